SELECT * FROM erp_loc101 WHERE regexp_full_match(cntry, ' *(DE|US|USA|) *', 'i')
