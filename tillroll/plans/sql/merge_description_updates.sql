SELECT product_id,
       if(update_id IS NULL, p.product_description, trim(u.product_description, ' ')) AS product_description,
       update_id, updated_at
FROM product_master p LEFT JOIN $_newest_updates u USING (product_id)
