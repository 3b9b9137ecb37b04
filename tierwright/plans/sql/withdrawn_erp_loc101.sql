SELECT * FROM loaded_erp_loc101 WHERE delivered_on IS DISTINCT FROM DATE '2024-11-30'
