WITH edges AS $pair_lift
SELECT count(*) AS pair_count, max(co_purchase_count) AS max_co_purchase_count, avg(lift) AS avg_lift,
       (SELECT count(*) FROM (SELECT product_a_id FROM edges UNION SELECT product_b_id FROM edges)) AS product_count
FROM edges
