WITH first_purchases AS (
    SELECT product_id, (min(transaction_date - launch_date) // 7)::INT AS launch_week
    FROM $_customer_lines
    WHERE is_new_product AND transaction_date >= launch_date
    GROUP BY product_id, customer_id
)
SELECT product_id, launch_week, count(*) AS first_time_buyers,
       sum(count(*)) OVER (PARTITION BY product_id ORDER BY launch_week)::BIGINT AS cumulative_buyers,
       100 * cumulative_buyers / (SELECT count(*) FROM customer_master) AS penetration_pct
FROM first_purchases
GROUP BY 1, 2
