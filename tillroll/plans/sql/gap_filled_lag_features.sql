WITH daily AS $daily_category_sales,
calendar AS (
    SELECT category_medium,
           unnest(generate_series(min(sales_date), (SELECT max(sales_date) FROM daily), INTERVAL 1 DAY))::DATE
               AS sales_date
    FROM daily
    GROUP BY 1
), filled AS (
    SELECT sales_date, category_medium, coalesce(daily_sales, 0) AS daily_sales, coalesce(txn_count, 0) AS txn_count,
           coalesce(total_qty, 0) AS total_qty
    FROM calendar LEFT JOIN daily USING (sales_date, category_medium)
)
SELECT * EXCLUDE (past), past[-1] AS lag_1, past[-2] AS lag_2, past[-3] AS lag_3, past[-7] AS lag_7,
       past[-14] AS lag_14, list_avg(past[-7:]) AS ma_7
FROM (
    SELECT *, list(daily_sales) OVER earlier AS past
    FROM filled
    WINDOW earlier AS (PARTITION BY category_medium ORDER BY sales_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
WHERE len(past) = 14
