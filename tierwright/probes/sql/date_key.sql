SELECT sls_order_dt, date_key, row_count FROM order_days
