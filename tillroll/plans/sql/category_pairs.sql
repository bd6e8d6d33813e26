WITH items AS (SELECT DISTINCT basket_id, category_large FROM $_customer_lines)
SELECT a.category_large AS category_a, b.category_large AS category_b, count(*) AS co_purchase_count
FROM items a JOIN items b ON a.basket_id = b.basket_id AND a.category_large < b.category_large
GROUP BY ALL
HAVING count(*) >= 10
ORDER BY co_purchase_count DESC, category_a, category_b
LIMIT 20
