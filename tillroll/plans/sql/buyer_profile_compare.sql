WITH lines AS $_customer_lines
SELECT *, 100 * buyer_count / sum(buyer_count) OVER (PARTITION BY product_id, attribute) AS buyer_pct
FROM (
    SELECT product_id, attribute, value, count(DISTINCT customer_id) AS buyer_count
    FROM (
        SELECT 'gender' AS attribute, gender AS value, * FROM lines
        UNION ALL SELECT 'age_group', age_group, * FROM lines
        UNION ALL SELECT 'membership_tier', membership_tier, * FROM lines
        UNION ALL SELECT 'has_children', has_children::VARCHAR, * FROM lines
    )
    GROUP BY ALL
)
