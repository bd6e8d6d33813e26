-- The newest lag features after the staged sales and products are merged by key.
WITH winners AS (
    SELECT table_name, v FROM $_staged_records
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, v[1] ORDER BY file_name DESC, line_number DESC) = 1
), lines AS (
    SELECT transaction_id, transaction_date, product_id, sales_amount FROM pos_transactions
    WHERE transaction_id NOT IN (SELECT v[1] FROM winners WHERE table_name = 'pos_transactions')
    UNION ALL SELECT v[1], v[3]::DATE, v[7], v[11]::BIGINT FROM winners WHERE table_name = 'pos_transactions'
), products AS (
    SELECT product_id, category_medium FROM product_master
    WHERE product_id NOT IN (SELECT v[1] FROM winners WHERE table_name = 'product_master')
    UNION ALL SELECT v[1], v[7] FROM winners WHERE table_name = 'product_master'
), daily AS (
    SELECT category_medium, transaction_date AS sales_date, sum(sales_amount)::BIGINT AS daily_sales,
           count(DISTINCT transaction_id) AS txn_count
    FROM lines JOIN products USING (product_id) WHERE category_medium IS NOT NULL GROUP BY ALL
), lagged AS (
    SELECT *, lag(daily_sales, 1) OVER days AS lag_1, lag(daily_sales, 7) OVER days AS lag_7,
           lag(daily_sales, 14) OVER days AS lag_14,
           avg(daily_sales) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS ma_7
    FROM daily WINDOW days AS (PARTITION BY category_medium ORDER BY sales_date)
)
SELECT * FROM lagged WHERE lag_14 IS NOT NULL QUALIFY sales_date = max(sales_date) OVER ()
