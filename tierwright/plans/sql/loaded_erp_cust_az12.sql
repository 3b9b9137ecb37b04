SELECT * FROM erp_cust_az12 UNION ALL BY NAME SELECT * FROM delivered_demographics
