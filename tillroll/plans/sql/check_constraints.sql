WITH counts AS (
    SELECT 'store_master' AS table_name, count(*) AS row_count,
           MAP {'primary_key store_id': count(DISTINCT store_id),
                'not_null store_id': count(store_id),
                'not_null store_name': count(store_name)} AS fit
    FROM store_master
    UNION ALL
    SELECT 'product_master', count(*),
           MAP {'primary_key product_id': count(DISTINCT product_id),
                'not_null product_id': count(product_id),
                'not_null product_name': count(product_name),
                'not_null manufacturer_name': count(manufacturer_name),
                'not_null category_large': count(category_large)}
    FROM product_master
    UNION ALL
    SELECT 'customer_master', count(*),
           MAP {'primary_key customer_id': count(DISTINCT customer_id), 'not_null customer_id': count(customer_id)}
    FROM customer_master
    UNION ALL
    SELECT 'pos_transactions', count(*),
           MAP {'primary_key transaction_id': count(DISTINCT transaction_id),
                'foreign_key customer_id': count(*) FILTER (customer_id IN (SELECT customer_id FROM customer_master)),
                'foreign_key store_id': count(*) FILTER (store_id IN (SELECT store_id FROM store_master)),
                'foreign_key product_id': count(*) FILTER (product_id IN (SELECT product_id FROM product_master)),
                'not_null transaction_id': count(transaction_id),
                'not_null basket_id': count(basket_id),
                'not_null transaction_date': count(transaction_date),
                'not_null customer_id': count(customer_id),
                'not_null store_id': count(store_id),
                'not_null product_id': count(product_id)}
    FROM pos_transactions
    UNION ALL
    SELECT 'inventory', count(*),
           MAP {'primary_key inventory_date,store_id,product_id':
                    count(DISTINCT (inventory_date, store_id, product_id)),
                'foreign_key store_id': count(*) FILTER (store_id IN (SELECT store_id FROM store_master)),
                'foreign_key product_id': count(*) FILTER (product_id IN (SELECT product_id FROM product_master)),
                'not_null inventory_date': count(inventory_date),
                'not_null store_id': count(store_id),
                'not_null product_id': count(product_id)}
    FROM inventory
)
SELECT table_name, split_part(entry.key, ' ', 1) AS constraint_type, split_part(entry.key, ' ', 2) AS column_name,
       row_count, row_count - entry.value AS violations
FROM (SELECT *, unnest(map_entries(fit)) AS entry FROM counts)
