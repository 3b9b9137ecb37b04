SELECT cst_key, cst_martial_status AS cst_marital_status FROM crm_cust_info
