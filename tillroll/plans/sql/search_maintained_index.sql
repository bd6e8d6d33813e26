WITH described AS (
    SELECT product_id, product_name, update_id, if(update_id IS NULL, p.product_description, u.product_description) AS text
    FROM product_master p LEFT JOIN $_newest_updates u USING (product_id)
)
SELECT request_id, hit_rank, product_id, product_name, update_id, score FROM $_bm25_hits JOIN described USING (product_id)
