-- Each search request with the products that pass its filters.
SELECT request_id, query_text, p.*
FROM search_requests r JOIN product_master p
  ON (r.category_large IS NULL OR p.category_large = r.category_large)
 AND (r.manufacturer_name IS NULL OR p.manufacturer_name = r.manufacturer_name)
 AND (r.is_new_product IS NULL OR p.is_new_product = r.is_new_product)
 AND (r.max_price IS NULL OR p.unit_price <= r.max_price)
