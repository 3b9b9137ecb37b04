SELECT 'cst_gndr' AS missing_column, * FROM crm_cust_info WHERE cst_gndr IS NULL
UNION ALL
SELECT 'cst_id', * FROM crm_cust_info WHERE cst_id IS NULL
