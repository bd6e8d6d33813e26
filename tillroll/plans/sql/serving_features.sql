WITH daily AS (SELECT * FROM $daily_category_sales WHERE sales_date BETWEEN DATE '2026-09-10' AND DATE '2026-10-01')
SELECT category_medium, last_date AS sales_date, sales[-2] AS lag_1, sales[-3] AS lag_2, sales[-4] AS lag_3,
       sales[-8] AS lag_7, sales[-15] AS lag_14, list_avg(sales[-8:-2]) AS ma_7,
       lines[-2] AS txn_count, units[-2] AS total_qty
FROM (
    SELECT category_medium, max(sales_date) AS last_date, list(daily_sales ORDER BY sales_date) AS sales,
           list(txn_count ORDER BY sales_date) AS lines, list(total_qty ORDER BY sales_date) AS units
    FROM daily
    GROUP BY 1
)
WHERE last_date = (SELECT max(sales_date) FROM daily) AND lag_14 IS NOT NULL
