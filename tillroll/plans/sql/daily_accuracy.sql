SELECT metric_date, category_medium, count(*) AS prediction_count, avg(actual_sales) AS avg_actual_sales,
       avg(predicted_sales) AS avg_predicted_sales, sqrt(avg(miss ** 2)) AS rmse,
       avg(percent_miss * sign(actual_sales)) AS mape,
       CASE WHEN count(DISTINCT actual_sales) FILTER (miss IS NOT NULL) > 1 AND count(DISTINCT predicted_sales) > 1
            THEN corr(actual_sales, predicted_sales) END AS correlation
FROM $_log
WHERE actual_sales IS NOT NULL
GROUP BY ALL
