WITH described AS (SELECT product_id, product_description AS text FROM product_master)
SELECT * FROM $_bm25_hits
