-- Baskets shared by every two known products, in both directions.
WITH items AS (SELECT DISTINCT basket_id, product_id FROM $_product_lines)
SELECT a.product_id AS item, b.product_id AS companion, count(*) AS shared
FROM items a JOIN items b ON a.basket_id = b.basket_id AND a.product_id <> b.product_id
GROUP BY ALL
