SELECT * FROM $daily_category_sales
