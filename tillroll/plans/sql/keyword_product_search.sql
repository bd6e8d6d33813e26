SELECT request_id, product_id, product_name, brand_name, manufacturer_name, category_large, unit_price, cost_price,
       unit_volume || unit_measure AS unit_size, is_new_product,
       if(unit_price = 0, 0, 100 * (unit_price - cost_price) / unit_price) AS margin_pct
FROM (SELECT *, concat('%', lower(query_text), '%') AS pattern FROM $_allowed_products)
WHERE lower(product_name) LIKE pattern OR lower(brand_name) LIKE pattern OR lower(product_description) LIKE pattern
