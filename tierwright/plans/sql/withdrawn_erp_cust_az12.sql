SELECT * FROM loaded_erp_cust_az12 WHERE delivered_on IS DISTINCT FROM DATE '2024-11-30'
