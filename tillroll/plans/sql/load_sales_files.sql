SELECT v[1] AS transaction_id, v[2] AS basket_id, v[3]::DATE AS transaction_date,
       epoch(v[4]::TIME)::INT AS transaction_time, v[5] AS customer_id, v[6] AS store_id, v[7] AS product_id,
       v[8]::BIGINT AS quantity, v[9]::BIGINT AS unit_selling_price, v[10]::BIGINT AS discount_amount,
       v[11]::BIGINT AS sales_amount, v[12] AS day_of_week
FROM $_staged_records
WHERE table_name = 'pos_transactions' AND reason IS NULL
