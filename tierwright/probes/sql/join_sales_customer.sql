SELECT sale.*, customer_key
FROM distinct_sales AS sale JOIN gold_dim_customer ON source_customer_id = sls_cust_id
