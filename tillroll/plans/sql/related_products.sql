SELECT target_id,
       row_number() OVER (PARTITION BY target_id ORDER BY co_purchase_count DESC, product_id)::INT AS related_rank,
       product_id, product_name, category_large, brand_name, co_purchase_count
FROM (
    SELECT t.product_id AS target_id, c.product_id, count(*) AS co_purchase_count
    FROM (SELECT DISTINCT basket_id, product_id FROM $_product_lines) t
    JOIN (SELECT DISTINCT basket_id, product_id FROM $_customer_lines) c USING (basket_id)
    WHERE t.product_id <> c.product_id
    GROUP BY ALL
) JOIN product_master USING (product_id)
QUALIFY related_rank <= 15
