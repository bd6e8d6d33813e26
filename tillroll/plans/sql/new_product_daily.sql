SELECT product_id, product_name, brand_name, manufacturer_name, category_large, category_medium, unit_price, cost_price,
       launch_date, (DATE '2026-09-30' - launch_date)::INT AS days_since_launch,
       transaction_date, (transaction_date - launch_date)::INT AS days_after_launch,
       count(*) AS daily_transactions, sum(quantity)::BIGINT AS daily_quantity,
       sum(sales_amount)::BIGINT AS daily_sales,
       count(DISTINCT customer_id) AS daily_unique_buyers, count(DISTINCT store_id) AS daily_selling_stores
FROM $_product_lines
WHERE is_new_product
GROUP BY ALL
