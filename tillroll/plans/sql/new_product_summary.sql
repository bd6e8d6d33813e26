SELECT product_id, product_name, brand_name, manufacturer_name, category_large, launch_date,
       sum(sales_amount)::BIGINT AS sales_amount, sum(quantity)::BIGINT AS quantity,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT store_id) AS selling_stores
FROM $_last_month
WHERE is_new_product
GROUP BY ALL
