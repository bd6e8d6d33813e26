SELECT printf('T%09d', (
           (SELECT coalesce(max(transaction_id[2:]::HUGEINT), 0) FROM pos_transactions
            WHERE regexp_full_match(transaction_id, 'T[0-9]+'))
           + row_number() OVER (ORDER BY run_hour, transaction_time, t.transaction_id)
       )::BIGINT) AS transaction_id,
       basket_id, DATE '2026-10-01' AS transaction_date, transaction_time, customer_id, store_id, product_id, quantity,
       unit_selling_price, discount_amount, sales_amount, '木' AS day_of_week
FROM pos_transactions t
JOIN range(1, 24) runs(run_hour) ON transaction_time BETWEEN (run_hour - 1) * 3600 AND run_hour * 3600
WHERE t.transaction_date = DATE '2025-10-01'
