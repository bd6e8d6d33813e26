-- New products with the established products of the same brand and small category.
SELECT n.product_id AS new_product_id, o.product_id AS incumbent_id, n.launch_date
FROM product_master n JOIN product_master o USING (brand_name, category_small)
WHERE n.is_new_product AND o.is_new_product IS NOT TRUE
