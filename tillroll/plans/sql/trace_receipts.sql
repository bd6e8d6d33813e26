SELECT * FROM pos_transactions
WHERE basket_id IN (
    SELECT basket_id FROM pos_transactions WHERE transaction_id IN ('T000001000', 'T000002500', 'T000040000'))
