SELECT category_medium, avg(rmse) AS avg_rmse, avg(mape) AS avg_mape
FROM $daily_accuracy
WHERE rmse IS NOT NULL
GROUP BY ALL
ORDER BY avg_rmse DESC, category_medium NULLS LAST
LIMIT 15
