SELECT product_id, product_name, brand_name, manufacturer_name, category_large, is_new_product,
       sum(l.sales_amount)::BIGINT AS sales_amount,
       sum(l.quantity)::BIGINT AS quantity,
       sum(l.sales_amount - l.quantity * cost_price)::BIGINT AS gross_profit,
       round(1000 * gross_profit / nullif(sum(l.sales_amount), 0)) / 10 AS gross_margin_pct,
       count(DISTINCT customer_id) AS unique_customers
FROM $_customer_lines l
WHERE gender = 'F' AND age_group = '30s' AND has_children
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY sales_amount DESC NULLS LAST, product_id
LIMIT 20
