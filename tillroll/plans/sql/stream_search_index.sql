SELECT token, product_id, count(*) AS term_count,
       sum(count(*)) OVER (PARTITION BY product_id)::BIGINT AS description_tokens
FROM (
    SELECT product_id, if(update_id IS NULL, p.product_description, u.product_description) AS text
    FROM product_master p LEFT JOIN $_newest_updates u USING (product_id)
) JOIN $_tokens USING (text)
GROUP BY 1, 2
