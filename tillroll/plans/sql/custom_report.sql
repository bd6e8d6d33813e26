SELECT strftime(transaction_date, '%Y-%m') AS year_month, store_format, category_large, has_children,
       sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       count(*) AS tx_count,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT basket_id) AS basket_count,
       round(total_sales / basket_count)::BIGINT AS avg_basket_value,
       round(10 * total_quantity / basket_count) / 10 AS avg_items_per_basket,
       count(DISTINCT product_id) AS product_variety,
       round(1000 * count(*) FILTER (discount_amount > 0) / tx_count) / 10 AS discount_rate
FROM $_report_lines
GROUP BY 1, 2, 3, 4
