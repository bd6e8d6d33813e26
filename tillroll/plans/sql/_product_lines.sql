-- Lines of known products.
SELECT *, date_trunc('month', transaction_date)::DATE AS sales_month
FROM pos_transactions JOIN product_master USING (product_id)
