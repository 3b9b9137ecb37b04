SELECT * FROM erp_loc101 UNION ALL BY NAME SELECT * FROM delivered_locations
