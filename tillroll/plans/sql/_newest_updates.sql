-- The winning description update of each product.
SELECT * FROM description_updates
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, update_id DESC) = 1
