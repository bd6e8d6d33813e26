SELECT DISTINCT category_large, category_medium, category_small FROM product_master
