SELECT * FROM inventory WHERE inventory_date <> DATE '2026-09-30'
UNION ALL
SELECT * REPLACE (DATE '2026-09-30' AS inventory_date)
FROM inventory i
WHERE i.inventory_date = (SELECT max(inventory_date) FROM inventory WHERE inventory_date < DATE '2026-09-30')
