SELECT DISTINCT category_medium, category_total FROM $latest_forecast
