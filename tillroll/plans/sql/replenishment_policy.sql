SELECT store_id, product_id, stock_quantity, units / 30 AS daily_rate,
       greatest(1, floor(3 * units / 30))::BIGINT AS new_safety_stock,
       greatest(new_safety_stock + 1, floor(55 * units / 300))::BIGINT AS new_reorder_point,
       CASE WHEN stock_quantity IS NULL THEN NULL
            WHEN units <= 0 THEN 999
            ELSE least(999, round(300 * stock_quantity / units) / 10) END AS new_days_of_supply
FROM (SELECT * REPLACE (coalesce(units, 9) AS units) FROM $_positions)  -- 9 units in 30 days are 0.3 a day
