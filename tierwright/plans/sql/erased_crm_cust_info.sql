SELECT cst_id, cst_key, if(number IS NULL, cst_firstname, NULL) AS cst_firstname,
    if(number IS NULL, cst_lastname, NULL) AS cst_lastname,
    if(number IS NULL, cst_martial_status, NULL) AS cst_martial_status,
    if(number IS NULL, cst_gndr, NULL) AS cst_gndr, cst_create_date
FROM crm_cust_info LEFT JOIN expired_numbers ON spelling = cst_key
