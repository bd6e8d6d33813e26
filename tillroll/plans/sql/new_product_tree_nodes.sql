WITH roots AS (SELECT product_id AS root_id FROM product_master WHERE is_new_product)
SELECT root_id, child_id AS product_id, level, parent_id, shared AS co_purchase_count
FROM $_tree_edges JOIN roots USING (root_id)
QUALIFY row_number() OVER (PARTITION BY root_id, child_id ORDER BY parent_id) = 1
UNION ALL
SELECT root_id, root_id, 0, NULL, 0 FROM roots
