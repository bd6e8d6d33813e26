SELECT product_id, product_name || if(is_new_product, ' [NEW]', '') AS display_name, unit_price, cost_price,
       if(unit_price = 0, 0, 100 * (unit_price - cost_price) / unit_price) AS margin_pct
FROM product_master
