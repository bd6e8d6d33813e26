SELECT category_medium,
       row_number() OVER (PARTITION BY category_medium ORDER BY shared_baskets DESC, product_id)::INT AS attach_rank,
       product_id, product_name, shared_baskets
FROM (
    SELECT c.category_medium, l.product_id, l.product_name, count(DISTINCT basket_id) AS shared_baskets
    FROM (SELECT DISTINCT basket_id, category_medium FROM $_product_lines WHERE category_medium IS NOT NULL) c
    JOIN $_product_lines l USING (basket_id)
    WHERE l.category_medium IS DISTINCT FROM c.category_medium
    GROUP BY ALL
)
QUALIFY attach_rank <= 10
