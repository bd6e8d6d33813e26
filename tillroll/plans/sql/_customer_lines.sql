-- Lines whose product and customer are known.
SELECT * FROM $_product_lines JOIN customer_master USING (customer_id)
