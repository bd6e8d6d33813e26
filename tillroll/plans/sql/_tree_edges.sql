-- The three-level co-purchase tree of every known product.
-- No tree holds more than 51 products, so no parent ever looks beyond its best 51 companions.
WITH pairs AS (
    SELECT * FROM $_shared_baskets
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY shared DESC, companion) <= 51
), level1 AS (
    SELECT item AS root_id, item AS parent_id, companion AS child_id, shared,
           row_number() OVER (PARTITION BY item ORDER BY shared DESC, companion) AS place
    FROM pairs
    QUALIFY place <= 5
), level2 AS (
    SELECT p.root_id, item AS parent_id, companion AS child_id, pairs.shared, p.place AS parent_place,
           row_number() OVER (PARTITION BY p.root_id, item ORDER BY pairs.shared DESC, companion) AS own_place
    FROM level1 p JOIN pairs ON item = p.child_id
    ANTI JOIN level1 placed ON placed.root_id = p.root_id AND placed.child_id = companion
    WHERE companion <> p.root_id
    QUALIFY own_place <= 5
), expanded AS (
    SELECT root_id, child_id
    FROM level2
    GROUP BY root_id, child_id
    QUALIFY row_number() OVER (PARTITION BY root_id ORDER BY min([parent_place, own_place])) <= 10
), level3 AS (
    SELECT p.root_id, item AS parent_id, companion AS child_id, shared
    FROM expanded p JOIN pairs ON item = p.child_id
    ANTI JOIN (SELECT root_id, child_id FROM level1 UNION SELECT root_id, child_id FROM level2) placed
        ON placed.root_id = p.root_id AND placed.child_id = companion
    WHERE companion <> p.root_id
    QUALIFY row_number() OVER (PARTITION BY p.root_id, item ORDER BY shared DESC, companion) <= 2
)
SELECT root_id, 1 AS level, parent_id, child_id, shared FROM level1
UNION ALL SELECT root_id, 2, parent_id, child_id, shared FROM level2
UNION ALL SELECT root_id, 3, parent_id, child_id, shared FROM level3
