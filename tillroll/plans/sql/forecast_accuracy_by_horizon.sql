SELECT category_medium, horizon_days, count(*) AS forecast_count, sqrt(avg(miss ** 2)) AS rmse, avg(miss) AS mae,
       100 * avg(miss / nullif(abs(actual), 0)) AS mape
FROM (
    SELECT f.category_medium, (forecast_date - created_at::DATE)::INT AS horizon_days,
           coalesce(daily_sales, 0) AS actual, abs(actual - predicted_sales) AS miss
    FROM forecast_results f
    LEFT JOIN $daily_category_sales d ON sales_date = forecast_date AND d.category_medium = f.category_medium
    WHERE forecast_date <= (SELECT max(transaction_date) FROM pos_transactions)
)
GROUP BY ALL
