SELECT store_id, product_id, stock_quantity, units / 30 AS daily_rate,
       CASE WHEN units > 0 THEN 30 * if(stock_quantity < 0, 0, stock_quantity) / units END AS days_to_stockout,
       CASE WHEN floor(days_to_stockout) <= DATE '9999-12-31' - DATE '2026-09-30'
            THEN DATE '2026-09-30' + floor(days_to_stockout)::INT END AS stockout_date
FROM $_positions
