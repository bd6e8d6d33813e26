SELECT metric_date, count(*) AS scored_count, sqrt(avg(miss ** 2)) AS rmse, avg(miss) AS mae, avg(percent_miss) AS mape
FROM $_log
WHERE miss IS NOT NULL AND metric_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
GROUP BY ALL
