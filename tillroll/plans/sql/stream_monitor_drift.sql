SELECT metric_date, row_count, psi, drift_level FROM $monitor_drift WHERE column_name = 'sales_lag_1'
