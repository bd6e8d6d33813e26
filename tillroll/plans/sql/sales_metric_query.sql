SELECT category_large, membership_tier, store_format, (transaction_time // 3600)::INT AS hour_of_day,
       sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       sum(sales_amount - quantity * cost_price)::BIGINT AS total_gross_profit,
       100 * total_gross_profit / nullif(total_sales, 0) AS gross_margin_pct,
       avg(unit_selling_price) AS avg_selling_price,
       sum(discount_amount * quantity)::BIGINT AS total_discount_amount,
       count(*) AS transaction_count,
       count(DISTINCT basket_id) AS basket_count,
       count(DISTINCT customer_id) AS unique_customer_count,
       count(DISTINCT product_id) AS unique_product_count,
       count(DISTINCT store_id) AS unique_store_count
FROM pos_transactions
LEFT JOIN product_master USING (product_id)
LEFT JOIN customer_master USING (customer_id)
LEFT JOIN store_master USING (store_id)
GROUP BY 1, 2, 3, 4
