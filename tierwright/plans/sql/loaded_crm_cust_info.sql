SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM delivered_customers
