SELECT category_large, manufacturer_name,
       sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       sum(stock_quantity)::BIGINT AS total_stock,
       avg(days_of_supply)::DOUBLE AS avg_days_of_supply,
       count(inventory_date) AS inventory_item_count,
       count(on_file) AS product_count
FROM (
    SELECT product_id, sales_amount, quantity FROM pos_transactions
    UNION ALL BY NAME SELECT product_id, stock_quantity, days_of_supply, inventory_date FROM inventory
    UNION ALL BY NAME SELECT product_id, true AS on_file FROM product_master
) LEFT JOIN product_master USING (product_id)
GROUP BY ALL
