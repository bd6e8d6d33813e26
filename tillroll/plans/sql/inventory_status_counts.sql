SELECT stock_status, count(*) AS row_count FROM $latest_inventory GROUP BY ALL
