SELECT sls_order_dt, strftime(sls_order_dt, '%Y%m%d') AS compact, row_count FROM order_days
