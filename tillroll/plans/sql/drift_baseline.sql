SELECT *, 0::DOUBLE AS predicted_sales, daily_sales AS actual_sales, sales_date::TIMESTAMP AS inference_timestamp
FROM $refresh_feature_table
QUALIFY sales_date <= max(sales_date) OVER () - 30
