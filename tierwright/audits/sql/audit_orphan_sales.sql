WITH looked_up AS (
    SELECT *, EXISTS (SELECT 1 FROM silver_customers WHERE cst_id = sls_cust_id) AS has_customer,
        EXISTS (SELECT 1 FROM silver_products WHERE prd_key = sls_prd_key) AS has_product
    FROM distinct_sales
)
SELECT * EXCLUDE (has_customer, has_product),
    CASE WHEN has_product THEN 'customer' WHEN has_customer THEN 'product'
        ELSE 'both' END AS missing
FROM looked_up WHERE NOT (has_customer AND has_product)
