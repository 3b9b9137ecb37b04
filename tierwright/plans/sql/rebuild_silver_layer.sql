WITH counted(table_name, bronze_rows, keyed_rows, silver_rows) AS (
    SELECT 'crm_cust_info', count(*), count(cst_key), (SELECT count(*) FROM silver_customers)
    FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', count(*), count(prd_key), (SELECT count(*) FROM silver_products)
    FROM crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details', count(*), (SELECT count(*) FROM repaired_sales),
        (SELECT count(*) FROM silver_sales)
    FROM crm_sales_details
    UNION ALL
    SELECT 'erp_loc_a101', count(*), count(cid), (SELECT count(*) FROM silver_locations)
    FROM erp_loc101
    UNION ALL
    SELECT 'erp_cust_az12', count(*), count(cid), (SELECT count(*) FROM silver_demographics)
    FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_px_cat_g1v2', count(*), count(id), (SELECT count(*) FROM silver_categories)
    FROM erp_px_cat_g1v2
)
SELECT table_name, bronze_rows, bronze_rows - keyed_rows AS keyless_rows,
    keyed_rows - silver_rows AS merged_rows, silver_rows,
    if(silver_rows > 0, TIMESTAMP '2025-01-01', NULL) AS dwh_create_date
FROM counted
