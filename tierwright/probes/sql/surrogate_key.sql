SELECT row_number() OVER (ORDER BY cst_id NULLS FIRST, cst_key) AS customer_key, cst_id, cst_key
FROM silver_customers
