SELECT cst_key, cst_id, cst_create_date FROM silver_customers
