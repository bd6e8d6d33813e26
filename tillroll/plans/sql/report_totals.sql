WITH shown AS (
    SELECT sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity, count(*) AS tx_count,
           count(DISTINCT customer_id) AS customer_count, count(DISTINCT basket_id) AS basket_count
    FROM $_report_lines
    GROUP BY brand_name
    ORDER BY total_sales DESC NULLS LAST, brand_name NULLS LAST
    LIMIT 100
), totals AS (
    UNPIVOT (SELECT coalesce(sum(COLUMNS(*)), 0)::BIGINT FROM shown) ON COLUMNS(*) INTO NAME measure VALUE total
)
SELECT measure, total,
       CASE WHEN total > 1000000 THEN printf('%.1fM', round(total / 100000) / 10)
            WHEN total > 1000 THEN printf('%.1fK', round(total / 100) / 10)
            ELSE format('{:,}', total) END AS display
FROM totals
