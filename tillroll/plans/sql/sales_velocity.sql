SELECT store_id, product_id, sum(quantity)::BIGINT AS last_30d_sales,
       round(100 * sum(quantity) / 30) / 100 AS avg_daily_sales
FROM pos_transactions
WHERE transaction_date BETWEEN DATE '2026-08-31' AND DATE '2026-09-30'
GROUP BY ALL
