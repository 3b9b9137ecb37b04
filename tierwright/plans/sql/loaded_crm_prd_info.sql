SELECT * FROM crm_prd_info UNION ALL BY NAME SELECT * FROM delivered_products
