SELECT crm.* EXCLUDE (dwh_create_date), cntry
FROM silver_customers AS crm LEFT JOIN silver_locations ON cid = cst_key
