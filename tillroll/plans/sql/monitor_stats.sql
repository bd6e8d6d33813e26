SELECT metric_date, category_medium, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM $_log UNPIVOT INCLUDE NULLS (value FOR column_name IN (sales_lag_1, predicted_sales, actual_sales))
GROUP BY ALL
