SELECT sls_order_dt, month_name, weekday_name, row_count FROM order_days
