SELECT sales_date, category_medium, daily_sales, txn_count, total_qty,
       past[-1] AS lag_1, past[-2] AS lag_2, past[-3] AS lag_3, past[-7] AS lag_7, past[-14] AS lag_14,
       list_avg(past[-7:]) AS ma_7, day_of_week, is_weekend, month_num, quarter_num
FROM (
    SELECT *, list(daily_sales) OVER earlier AS past
    FROM $calendar_features
    WINDOW earlier AS (PARTITION BY category_medium ORDER BY sales_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
WHERE lag_14 IS NOT NULL
