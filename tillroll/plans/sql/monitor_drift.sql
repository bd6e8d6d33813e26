WITH observed AS (
    SELECT metric_date AS day, column_name, value, metric_date < DATE '2026-09-01' AS in_baseline
    FROM $_log UNPIVOT INCLUDE NULLS (value FOR column_name IN (sales_lag_1, sales_lag_7, sales_ma_7, predicted_sales))
)
SELECT day AS metric_date, * EXCLUDE (day) FROM $_drift
