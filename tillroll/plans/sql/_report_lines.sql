-- Lines whose product, customer and store are known.
SELECT l.*, s.store_format FROM $_customer_lines l JOIN store_master s USING (store_id)
