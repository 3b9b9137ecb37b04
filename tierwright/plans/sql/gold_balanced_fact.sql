SELECT sls_ord_num AS order_number,
    coalesce((SELECT min(customer_key) FROM gold_dim_customer
        WHERE source_customer_id = sls_cust_id), 0) AS customer_key,
    coalesce((SELECT min(product_key) FROM gold_dim_product
        WHERE prd_key = sls_prd_key), 0) AS product_key,
    strftime(sls_order_dt, '%Y%m%d')::INTEGER AS order_date_key,
    sls_ship_dt AS ship_date, sls_due_dt AS due_date, sls_quantity, sls_price, sls_sales
FROM distinct_sales
