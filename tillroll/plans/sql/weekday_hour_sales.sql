SELECT day_of_week, (transaction_time // 3600)::INT AS hour_of_day, category_large,
       count(*) AS transaction_count, sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT basket_id) AS basket_count
FROM $_product_lines
GROUP BY ALL
