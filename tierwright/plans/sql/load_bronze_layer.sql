WITH landed(feed, table_name, rows_before) AS (
    SELECT 'customers', 'crm_cust_info', count(*) FROM crm_cust_info
    UNION ALL SELECT 'products', 'crm_prd_info', count(*) FROM crm_prd_info
    UNION ALL SELECT 'sales', 'crm_sales_details', count(*) FROM crm_sales_details
    UNION ALL SELECT 'locations', 'erp_loc101', count(*) FROM erp_loc101
    UNION ALL SELECT 'demographics', 'erp_cust_az12', count(*) FROM erp_cust_az12
    UNION ALL SELECT 'categories', 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
)
SELECT table_name, rows_before,
    count(*) FILTER (outcome = 'accepted') AS rows_loaded,
    count(*) FILTER (outcome = 'rejected') AS rows_rejected,
    rows_before + rows_loaded AS rows_after
FROM landed LEFT JOIN delivered_lines USING (feed)
GROUP BY table_name, rows_before
