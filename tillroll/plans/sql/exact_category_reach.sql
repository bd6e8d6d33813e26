SELECT category_large, period, sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT basket_id) AS basket_count
FROM (SELECT *, unnest([strftime(transaction_date, '%Y-%m'), strftime(transaction_date, '%Y'), 'all']) AS period
      FROM $_product_lines)
GROUP BY ALL
