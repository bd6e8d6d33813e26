WITH edges AS $pair_lift
SELECT product_id, product_name, category_large, count(*) AS connections, sum(co_purchase_count)::BIGINT AS weight
FROM product_master JOIN edges ON product_id IN (product_a_id, product_b_id)
GROUP BY ALL
