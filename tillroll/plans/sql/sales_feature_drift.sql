WITH observed AS (
    SELECT sales_date AS day, 'lag_1' AS column_name, lag_1 AS value,
           sales_date < max(sales_date) OVER () - 29 AS in_baseline
    FROM $refresh_feature_table
)
SELECT day AS sales_date, row_count, psi, drift_level FROM $_drift
