SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date FROM pos_transactions
