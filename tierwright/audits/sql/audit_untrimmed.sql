SELECT trim(raw.cst_firstname, ' ') AS cst_firstname
FROM crm_cust_info AS raw WHERE regexp_matches(raw.cst_firstname, '^ +[^ ]')
