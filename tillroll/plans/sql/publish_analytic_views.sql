SELECT 'product_monthly_sales' AS view_name, count(*) AS row_count FROM $product_monthly_sales
UNION ALL SELECT 'basket_pairs', count(*) FROM $basket_pairs
UNION ALL SELECT 'customer_profile', count(*) FROM $customer_profile
UNION ALL SELECT 'new_product_daily', count(*) FROM $new_product_daily
UNION ALL SELECT 'inventory_status', count(*) FROM $inventory_status
UNION ALL SELECT 'category_monthly_trend', count(*) FROM $category_monthly_trend
UNION ALL SELECT 'manufacturer_share', count(*) FROM $manufacturer_share
UNION ALL SELECT 'weekday_hour_sales', count(*) FROM $weekday_hour_sales
