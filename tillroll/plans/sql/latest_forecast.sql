SELECT *, sum(predicted_sales) OVER (PARTITION BY category_medium) AS category_total
FROM forecast_results
WHERE created_at = (SELECT max(created_at) FROM forecast_results)
