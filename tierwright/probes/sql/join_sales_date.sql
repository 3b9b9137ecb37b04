SELECT sale.*, date_key
FROM distinct_sales AS sale LEFT JOIN gold_dim_date ON full_date = sls_order_dt
