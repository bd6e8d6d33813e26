-- The newest stock of each store and product, with its recent units.
SELECT DISTINCT store_id, product_id, stock_quantity, last_30d_sales AS units
FROM inventory LEFT JOIN $sales_velocity USING (store_id, product_id)
WHERE inventory_date = (SELECT max(inventory_date) FROM inventory)
