SELECT metric_date, category_medium, count(*) AS prediction_count, count(miss) AS scored_count,
       sqrt(avg(miss ** 2)) AS rmse, avg(miss) AS mae, avg(percent_miss) AS mape
FROM $_log
GROUP BY ALL
