SELECT prediction_id, l.sales_date, l.category_medium, predicted_sales,
       coalesce(l.actual_sales, daily_sales) AS actual_sales,
       l.actual_sales IS NULL AND daily_sales IS NOT NULL AS was_filled
FROM prediction_log l
LEFT JOIN $daily_category_detail d
       ON d.sales_date = l.sales_date AND d.category_medium IS NOT DISTINCT FROM l.category_medium
