WITH products AS (
    SELECT product_id, product_name, category_large, count(DISTINCT basket_id) AS baskets
    FROM $_product_lines
    GROUP BY ALL
)
SELECT item AS product_a_id, a.product_name AS product_a_name, a.category_large AS product_a_category,
       companion AS product_b_id, b.product_name AS product_b_name, b.category_large AS product_b_category,
       shared AS co_occurrence_count,
       round(10000 * shared / a.baskets) / 100 AS confidence_a_to_b_pct,
       round(10000 * shared / b.baskets) / 100 AS confidence_b_to_a_pct
FROM $_shared_baskets
JOIN products a ON a.product_id = item
JOIN products b ON b.product_id = companion
WHERE item < companion AND shared >= 5
