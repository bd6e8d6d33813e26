SELECT 'basket' AS lookup, * FROM pos_transactions WHERE basket_id = 'B000000007'
UNION ALL
SELECT 'line', * FROM pos_transactions WHERE transaction_id = 'T000001000'
