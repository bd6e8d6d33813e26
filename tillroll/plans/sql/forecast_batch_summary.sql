SELECT created_at::DATE AS batch_date, count(*) AS total_records, count(DISTINCT category_medium) AS categories,
       min(forecast_date) AS forecast_from, max(forecast_date) AS forecast_to,
       round(fsum(predicted_sales)) AS total_predicted_sales
FROM forecast_results
GROUP BY ALL
ORDER BY batch_date DESC
LIMIT 7
