SELECT * FROM erp_px_cat_g1v2 UNION ALL BY NAME SELECT * FROM delivered_categories
