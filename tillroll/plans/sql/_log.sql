-- The prediction log with each row's day and absolute error.
SELECT *, prediction_timestamp::DATE AS metric_date, abs(actual_sales - predicted_sales) AS miss,
       100 * miss / nullif(abs(actual_sales), 0) AS percent_miss
FROM prediction_log
