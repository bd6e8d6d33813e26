SELECT transaction_date AS sales_date, category_medium, sum(sales_amount)::BIGINT AS daily_sales,
       count(DISTINCT transaction_id) AS txn_count, sum(quantity)::BIGINT AS total_qty
FROM $_product_lines
WHERE category_medium IS NOT NULL
GROUP BY ALL
