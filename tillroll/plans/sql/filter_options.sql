SELECT * FROM (
    SELECT 'gender' AS attribute, gender AS value FROM customer_master
    UNION SELECT 'age_group', age_group FROM customer_master
    UNION SELECT 'prefecture', prefecture FROM customer_master
    UNION SELECT 'membership_tier', membership_tier FROM customer_master
    UNION SELECT 'occupation', occupation FROM customer_master
    UNION SELECT 'category_large', category_large FROM product_master
    UNION SELECT 'category_medium', category_medium FROM product_master
    UNION SELECT 'manufacturer_name', manufacturer_name FROM product_master
    UNION SELECT 'store_id', store_id FROM store_master
    UNION SELECT 'min_date', min(transaction_date)::VARCHAR FROM pos_transactions
    UNION SELECT 'max_date', max(transaction_date)::VARCHAR FROM pos_transactions
)
WHERE value IS NOT NULL
