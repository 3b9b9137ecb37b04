SELECT 'crm_cust_info' AS table_name, cst_key AS raw_key FROM crm_cust_info
UNION ALL SELECT 'erp_loc101', cid FROM erp_loc101
UNION ALL SELECT 'erp_cust_az12', cid FROM erp_cust_az12
