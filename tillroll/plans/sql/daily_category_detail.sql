SELECT transaction_date AS sales_date, category_medium, sum(sales_amount)::BIGINT AS daily_sales,
       count(*) AS transaction_count, count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_quantity, avg(unit_selling_price) AS avg_unit_price,
       dayofweek(sales_date)::INT AS day_of_week, day(sales_date)::INT AS day_of_month,
       month(sales_date)::INT AS month, (isodow(sales_date) >= 6)::INT AS is_weekend
FROM $_product_lines
GROUP BY 1, 2
