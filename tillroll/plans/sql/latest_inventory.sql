SELECT store_id, store_name, product_id, product_name, category_large, manufacturer_name, stock_quantity, reorder_point,
       safety_stock, days_of_supply, stock_status, stock_status IN ('欠品', '要緊急発注', '要発注') AS needs_attention
FROM $inventory_status
WHERE inventory_date = (SELECT max(inventory_date) FROM inventory)
