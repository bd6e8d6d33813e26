WITH buyers AS (SELECT product_id, list(DISTINCT customer_id) AS ids FROM $_customer_lines GROUP BY ALL),
sizes AS (
    SELECT new_product_id, incumbent_id, coalesce(len(n.ids), 0) AS new_buyers, coalesce(len(o.ids), 0) AS old_buyers,
           coalesce(len(list_intersect(n.ids, o.ids)), 0) AS both_buyers
    FROM $_brand_extensions
    LEFT JOIN buyers n ON n.product_id = new_product_id
    LEFT JOIN buyers o ON o.product_id = incumbent_id
)
SELECT new_product_id, incumbent_id, new_buyers - both_buyers AS new_only, old_buyers - both_buyers AS incumbent_only,
       both_buyers, 100 * new_only / nullif(new_buyers, 0) AS new_only_pct
FROM sizes
