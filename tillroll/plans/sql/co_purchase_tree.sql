WITH items AS (SELECT DISTINCT basket_id, product_id FROM $_last_month),
pairs AS (
    SELECT a.product_id AS parent_id, b.product_id AS child_id, count(*) AS shared
    FROM items a JOIN items b USING (basket_id)
    WHERE b.product_id NOT IN (a.product_id, 'P00001')
    GROUP BY ALL
), level1 AS (
    SELECT *, 1 AS level, row_number() OVER (ORDER BY shared DESC, child_id) AS parent_place
    FROM pairs
    WHERE parent_id = 'P00001'
    QUALIFY parent_place <= 5
), level2 AS (
    SELECT c.*, 2 AS level, parent_place,
           row_number() OVER (PARTITION BY c.parent_id ORDER BY c.shared DESC, c.child_id) AS own_place
    FROM level1 p JOIN pairs c ON c.parent_id = p.child_id
    WHERE c.child_id NOT IN (SELECT child_id FROM level1)
    QUALIFY own_place <= 5
), level3 AS (
    SELECT *, 3 AS level
    FROM pairs
    WHERE parent_id IN (SELECT child_id FROM level2 GROUP BY 1 ORDER BY min([parent_place, own_place]) LIMIT 10)
      AND child_id NOT IN (SELECT child_id FROM level1 UNION SELECT child_id FROM level2)
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY shared DESC, child_id) <= 2
)
SELECT parent_id, child_id, product_name AS child_name, category_large AS child_category, brand_name AS child_brand,
       shared AS co_purchase_count, level
FROM (FROM level1 UNION ALL BY NAME FROM level2 UNION ALL BY NAME FROM level3)
JOIN product_master ON product_id = child_id
