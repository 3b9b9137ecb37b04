SELECT sale.*, product_key
FROM distinct_sales AS sale JOIN gold_dim_product ON prd_key = sls_prd_key
