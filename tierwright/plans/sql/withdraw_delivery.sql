WITH bronze_rows AS (
    SELECT 'bronze.crm_cust_info' AS object, 1 AS was, * FROM loaded_crm_cust_info
    UNION ALL BY NAME
    SELECT 'bronze.crm_cust_info' AS object, * FROM withdrawn_crm_cust_info
    UNION ALL BY NAME
    SELECT 'bronze.crm_prd_info' AS object, 1 AS was, * FROM loaded_crm_prd_info
    UNION ALL BY NAME
    SELECT 'bronze.crm_prd_info' AS object, * FROM withdrawn_crm_prd_info
    UNION ALL BY NAME
    SELECT 'bronze.crm_sales_details' AS object, 1 AS was, * FROM loaded_crm_sales_details
    UNION ALL BY NAME
    SELECT 'bronze.crm_sales_details' AS object, * FROM withdrawn_crm_sales_details
    UNION ALL BY NAME
    SELECT 'bronze.erp_loc101' AS object, 1 AS was, * FROM loaded_erp_loc101
    UNION ALL BY NAME
    SELECT 'bronze.erp_loc101' AS object, * FROM withdrawn_erp_loc101
    UNION ALL BY NAME
    SELECT 'bronze.erp_cust_az12' AS object, 1 AS was, * FROM loaded_erp_cust_az12
    UNION ALL BY NAME
    SELECT 'bronze.erp_cust_az12' AS object, * FROM withdrawn_erp_cust_az12
    UNION ALL BY NAME
    SELECT 'bronze.erp_px_cat_g1v2' AS object, 1 AS was, * FROM loaded_erp_px_cat_g1v2
    UNION ALL BY NAME
    SELECT 'bronze.erp_px_cat_g1v2' AS object, * FROM withdrawn_erp_px_cat_g1v2
), silver_rows AS (
    SELECT 'silver.crm_cust_info' AS object, 1 AS was, * FROM loaded_silver_customers
    UNION ALL BY NAME
    SELECT 'silver.crm_cust_info' AS object, * FROM withdrawn_silver_customers
    UNION ALL BY NAME
    SELECT 'silver.crm_prd_info' AS object, 1 AS was, * FROM loaded_silver_products
    UNION ALL BY NAME
    SELECT 'silver.crm_prd_info' AS object, * FROM withdrawn_silver_products
    UNION ALL BY NAME
    SELECT 'silver.crm_sales_details' AS object, 1 AS was, * FROM loaded_silver_sales
    UNION ALL BY NAME
    SELECT 'silver.crm_sales_details' AS object, * FROM withdrawn_silver_sales
    UNION ALL BY NAME
    SELECT 'silver.erp_loc_a101' AS object, 1 AS was, * FROM loaded_silver_locations
    UNION ALL BY NAME
    SELECT 'silver.erp_loc_a101' AS object, * FROM withdrawn_silver_locations
    UNION ALL BY NAME
    SELECT 'silver.erp_cust_az12' AS object, 1 AS was, * FROM loaded_silver_demographics
    UNION ALL BY NAME
    SELECT 'silver.erp_cust_az12' AS object, * FROM withdrawn_silver_demographics
    UNION ALL BY NAME
    SELECT 'silver.erp_px_cat_g1v2' AS object, 1 AS was, * FROM loaded_silver_categories
    UNION ALL BY NAME
    SELECT 'silver.erp_px_cat_g1v2' AS object, * FROM withdrawn_silver_categories
), counted AS (
    SELECT * EXCLUDE (delivered_on, file_name, was), count(was) AS old, count(*) - old AS new
    FROM bronze_rows GROUP BY ALL
), cleaned AS (
    SELECT * EXCLUDE (delivered_on, file_name, was), count(was) AS old, count(*) - old AS new
    FROM silver_rows GROUP BY ALL
), compared AS (
    SELECT object, old, new FROM counted UNION ALL SELECT object, old, new FROM cleaned
    UNION ALL SELECT 'bronze.' || table_name, 0, 0 FROM load_bronze_layer
    UNION ALL SELECT 'silver.' || table_name, 0, 0 FROM rebuild_silver_layer
)
SELECT split_part(object, '.', 1) AS layer, split_part(object, '.', 2) AS object_name,
    sum(old)::BIGINT AS rows_before, sum(greatest(old - new, 0))::BIGINT AS rows_removed,
    sum(greatest(new - old, 0))::BIGINT AS rows_restored, sum(new)::BIGINT AS rows_after
FROM compared GROUP BY ALL
