SELECT sls_order_dt, year, quarter, month, day, row_count FROM order_days
