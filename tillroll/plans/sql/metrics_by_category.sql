WITH scored AS (SELECT * FROM $_log WHERE miss IS NOT NULL),
categories AS (
    SELECT 'category' AS scope, category_medium, count(*) AS sample_count, avg(actual_sales) AS avg_sales,
           sqrt(avg(miss ** 2)) AS rmse, avg(percent_miss) AS mape
    FROM scored
    GROUP BY category_medium
)
SELECT * FROM categories
UNION ALL SELECT 'overall', NULL, count(*), avg(actual_sales), sqrt(avg(miss ** 2)), avg(percent_miss) FROM scored
UNION ALL SELECT 'category_mean', NULL, count(*), avg(avg_sales), avg(rmse), avg(mape) FROM categories
