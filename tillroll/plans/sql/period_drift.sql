-- The exact figures, which the sketches give as long as a category's period has at most 2,000 values.
WITH logged AS (
    SELECT category_medium, name, value, metric_date < DATE '2026-09-01' AS in_baseline,
           name || coalesce('=' || category_medium, '') AS series
    FROM $_log UNPIVOT INCLUDE NULLS (
        value FOR name IN (avg_unit_price, sales_lag_1, sales_lag_7, sales_ma_7, sales_ma_28, predicted_sales))
), observed AS (
    SELECT DATE '2026-09-01' AS day, series AS column_name, value, in_baseline FROM logged
)
SELECT category_medium, name AS column_name, compared.row_count, psi, drift_level
FROM (
    SELECT category_medium, name, series, count(*) AS row_count FROM logged WHERE NOT in_baseline GROUP BY ALL
) compared
LEFT JOIN $_drift drifted ON drifted.column_name = series
