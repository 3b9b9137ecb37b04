-- For each join of the star schema and each key, its rows on either side.
WITH lefts(join_name, key_value) AS (
    SELECT unnest(['demographics', 'location']), cst_key FROM silver_customers
    UNION ALL SELECT 'category', cat_id FROM silver_products
    UNION ALL SELECT 'customer', sls_cust_id::VARCHAR FROM distinct_sales
    UNION ALL SELECT 'product', sls_prd_key FROM distinct_sales
), rights(join_name, key_value) AS (
    SELECT 'demographics', cid FROM silver_demographics
    UNION ALL SELECT 'location', cid FROM silver_locations
    UNION ALL SELECT 'category', id FROM silver_categories
    UNION ALL SELECT 'customer', source_customer_id::VARCHAR FROM gold_dim_customer
    UNION ALL SELECT 'product', prd_key FROM gold_dim_product
)
SELECT * FROM (SELECT *, count(*) AS left_rows FROM lefts GROUP BY ALL)
FULL JOIN (SELECT *, count(*) AS right_rows FROM rights GROUP BY ALL) USING (join_name, key_value)
