WITH usable AS (
    SELECT *, if(sales_date >= max(sales_date) OVER () - 29, 'test', 'train') AS split
    FROM $extended_features
    WHERE daily_sales IS NOT NULL AND sales_lag_28 IS NOT NULL AND same_dow_avg_4w IS NOT NULL
), codes AS (
    SELECT category_medium, row_number() OVER (ORDER BY category_medium) - 1 AS code
    FROM (SELECT DISTINCT category_medium FROM usable WHERE split = 'train' AND category_medium IS NOT NULL)
)
SELECT sales_date, category_medium, split, coalesce(code, (SELECT count(*) FROM codes))::INT AS category_encoded,
       daily_sales, coalesce(sales_lag_1, 0) AS sales_lag_1, coalesce(sales_lag_7, 0) AS sales_lag_7, sales_lag_28,
       same_dow_avg_4w
FROM usable LEFT JOIN codes USING (category_medium)
