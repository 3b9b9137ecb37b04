SELECT * FROM erp_cust_az12 ANTI JOIN expired_numbers ON spelling = cid
