SELECT product_id, product_name, category_large, brand_name FROM product_master
