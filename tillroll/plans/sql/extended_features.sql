SELECT sales_date, category_medium, daily_sales,
       past[-1] AS sales_lag_1, past[-2] AS sales_lag_2, past[-3] AS sales_lag_3, past[-7] AS sales_lag_7,
       past[-14] AS sales_lag_14, past[-28] AS sales_lag_28,
       list_avg(list_reverse(past)[:7]) AS sales_ma_7, list_avg(list_reverse(past)[:14]) AS sales_ma_14,
       list_avg(past) AS sales_ma_28, list_stddev_samp(list_reverse(past)[:7]) AS sales_std_7,
       daily_sales - sales_lag_7 AS sales_diff_7, same_dow_avg_4w
FROM (
    SELECT *, list(daily_sales) OVER earlier AS past, avg(daily_sales) OVER same_weekday AS same_dow_avg_4w
    FROM $daily_category_detail
    WINDOW earlier AS (PARTITION BY category_medium ORDER BY sales_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
           same_weekday AS (PARTITION BY category_medium, day_of_week ORDER BY sales_date
                            ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
