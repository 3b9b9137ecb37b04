SELECT crm.* EXCLUDE (dwh_create_date), bdate, gen
FROM silver_customers AS crm LEFT JOIN silver_demographics ON cid = cst_key
