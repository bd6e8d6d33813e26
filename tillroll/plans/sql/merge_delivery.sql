WITH good AS MATERIALIZED (
    SELECT *, array_to_string(v[1:if(table_name = 'inventory', 3, 1)], ',') AS record_key
    FROM $_staged_records WHERE reason IS NULL
), winners AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY table_name, record_key) AS record_count FROM good
    QUALIFY row_number() OVER (PARTITION BY table_name, record_key ORDER BY file_name DESC, line_number DESC) = 1
), typed AS (
    SELECT *, CASE table_name
        WHEN 'store_master' THEN v[1:5] || [v[6]::BIGINT::VARCHAR, v[7]]
        WHEN 'product_master' THEN v[1:8] || v[9:10]::BIGINT[]::VARCHAR[] || v[11:14] || [lower(v[15])]
        WHEN 'customer_master' THEN v[1:8] || [v[9]::BIGINT::VARCHAR, lower(v[10]), v[11]]
        WHEN 'pos_transactions'
            THEN v[1:3] || [epoch(v[4]::TIME)::INT::VARCHAR] || v[5:7] || v[8:11]::BIGINT[]::VARCHAR[] || [v[12]]
        ELSE v[1:3] || v[4:6]::BIGINT[]::VARCHAR[] || [v[7]::DECIMAL(5, 1)::VARCHAR, v[8]] END AS offered
    FROM winners
), present(table_name, held) AS (
    SELECT 'store_master', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM store_master
    UNION SELECT 'product_master', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM product_master
    UNION SELECT 'customer_master', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM customer_master
    UNION SELECT 'pos_transactions', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM pos_transactions
    UNION SELECT 'inventory', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM inventory
)
SELECT table_name, file_name, line_number, record_key, record_count,
       CASE WHEN held IS NULL THEN 'inserted' WHEN held IS NOT DISTINCT FROM offered THEN 'unchanged' ELSE 'updated' END
           AS action
FROM typed LEFT JOIN (
    SELECT *, array_to_string(held[1:if(table_name = 'inventory', 3, 1)], ',') AS record_key FROM present
) USING (table_name, record_key)
