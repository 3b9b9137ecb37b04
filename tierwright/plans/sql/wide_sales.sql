-- The sales fact with its order date and all columns of its customer and product.
SELECT sls_ord_num AS order_number, date_key AS order_date_key, sls_order_dt AS order_date,
    sls_ship_dt AS ship_date, sls_due_dt AS due_date, sls_quantity, sls_price, sls_sales,
    buyer.*, article.*
FROM distinct_sales
JOIN gold_dim_customer AS buyer ON source_customer_id = sls_cust_id
JOIN gold_dim_product AS article ON prd_key = sls_prd_key
LEFT JOIN gold_dim_date ON full_date = sls_order_dt
