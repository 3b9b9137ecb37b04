SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM delivered_sales
