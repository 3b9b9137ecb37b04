SELECT * FROM erp_loc101 ANTI JOIN expired_numbers ON spelling = cid
