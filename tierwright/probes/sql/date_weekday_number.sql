SELECT sls_order_dt, weekday_number, row_count FROM order_days
