SELECT *,
       round(total_sales / nullif(total_quantity, 0))::BIGINT AS avg_selling_price,
       round(1000 * (total_sales - total_quantity * cost_price) / nullif(total_sales, 0)) / 10 AS gross_margin_pct
FROM (
    SELECT product_id, product_name, brand_name, manufacturer_name, category_large, category_medium, category_small,
           unit_price, cost_price, is_new_product, sales_month,
           count(DISTINCT basket_id) AS basket_count,
           count(*) AS transaction_count,
           sum(quantity)::BIGINT AS total_quantity,
           sum(sales_amount)::BIGINT AS total_sales,
           sum(discount_amount * quantity)::BIGINT AS total_discount
    FROM $_product_lines
    GROUP BY ALL
)
