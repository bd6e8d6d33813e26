WITH positions AS $_positions
SELECT store_id, product_id, stock_quantity, units AS last_30d_sales, 'idle' AS gap
FROM positions
WHERE stock_quantity > 0 AND coalesce(units, 0) <= 0
UNION ALL
SELECT *, 'sold_out' FROM positions WHERE stock_quantity <= 0 AND units > 0
UNION ALL
SELECT store_id, product_id, NULL, last_30d_sales, 'untracked'
FROM $sales_velocity ANTI JOIN positions USING (store_id, product_id)
WHERE last_30d_sales > 0
