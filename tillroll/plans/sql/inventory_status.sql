SELECT inventory_date, store_name, prefecture AS store_prefecture, store_id, product_id, product_name, category_large,
       manufacturer_name, stock_quantity, reorder_point, safety_stock, days_of_supply, last_replenishment_date,
       last_30d_sales, avg_daily_sales,
       CASE WHEN stock_quantity = 0 THEN '欠品'
            WHEN stock_quantity <= safety_stock THEN '要緊急発注'
            WHEN stock_quantity <= reorder_point THEN '要発注'
            WHEN days_of_supply > 30 THEN '過剰在庫'
            ELSE '適正' END AS stock_status
FROM inventory
JOIN product_master USING (product_id)
JOIN store_master USING (store_id)
LEFT JOIN $sales_velocity USING (store_id, product_id)
