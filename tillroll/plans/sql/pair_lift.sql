WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT basket_id, product_id, product_name, category_large FROM $_customer_lines)
)
SELECT a.product_id AS product_a_id, a.product_name AS product_a, a.category_large AS category_a,
       b.product_id AS product_b_id, b.product_name AS product_b, b.category_large AS category_b,
       count(*) AS co_purchase_count,
       round(1000 * count(*) / max(a.baskets)) / 10 AS confidence_a_to_b,
       round(1000 * count(*) / max(b.baskets)) / 10 AS confidence_b_to_a,
       round(100 * count(*) * (SELECT count(DISTINCT basket_id) FROM items) / max(a.baskets * b.baskets)) / 100 AS lift
FROM items a JOIN items b ON a.basket_id = b.basket_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(*) >= 50
ORDER BY co_purchase_count DESC, product_a_id, product_b_id
LIMIT 50
