SELECT 'bronze' AS layer, 'crm_sales_details' AS object_name, count(*) AS row_count
FROM crm_sales_details
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM gold_dim_date
