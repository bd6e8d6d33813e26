WITH observed AS (
    SELECT metric_date AS day, name || coalesce('=' || category_medium, '') AS column_name, value,
           metric_date < DATE '2026-09-01' AS in_baseline
    FROM $_log UNPIVOT INCLUDE NULLS (value FOR name IN (sales_lag_1, predicted_sales, actual_sales))
)
SELECT s.*, psi, drift_level
FROM $monitor_stats s
LEFT JOIN $_drift d ON day = metric_date AND d.column_name = s.column_name || coalesce('=' || category_medium, '')
WHERE metric_date >= DATE '2026-09-01'
