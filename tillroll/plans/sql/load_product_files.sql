SELECT v[1] AS product_id, v[2] AS jan_code, v[3] AS product_name, v[4] AS brand_name, v[5] AS manufacturer_name,
       v[6] AS category_large, v[7] AS category_medium, v[8] AS category_small, v[9]::BIGINT AS unit_price,
       v[10]::BIGINT AS cost_price, v[11] AS unit_volume, v[12] AS unit_measure, v[13]::DATE AS launch_date,
       v[14] AS product_description, v[15]::BOOLEAN AS is_new_product
FROM $_staged_records
WHERE table_name = 'product_master' AND reason IS NULL
