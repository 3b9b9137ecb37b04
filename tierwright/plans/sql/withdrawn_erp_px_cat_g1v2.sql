SELECT * FROM loaded_erp_px_cat_g1v2 WHERE delivered_on IS DISTINCT FROM DATE '2024-11-30'
