SELECT prediction_id, sales_date, category_medium, actual_sales, predicted_sales,
       actual_sales - predicted_sales AS error, percent_miss AS abs_pct_error
FROM $_log
