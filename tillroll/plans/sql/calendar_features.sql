SELECT *, dayofweek(sales_date)::INT AS day_of_week, (isodow(sales_date) >= 6)::INT AS is_weekend,
       month(sales_date)::INT AS month_num, quarter(sales_date)::INT AS quarter_num, year(sales_date)::INT AS year_num
FROM $daily_category_sales
