SELECT * REPLACE (trim(cst_firstname, ' ') AS cst_firstname) FROM crm_cust_info
