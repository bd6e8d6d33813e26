-- Lines of known products from 30 days before the newest sale on.
SELECT * FROM $_product_lines
WHERE transaction_date >= (SELECT max(transaction_date) - 30 FROM pos_transactions)
