SELECT category_medium, count(DISTINCT transaction_date) AS days, sum(sales_amount)::BIGINT AS total_sales,
       count(*) AS transaction_count
FROM $_product_lines
GROUP BY ALL
