SELECT * FROM crm_cust_info
WHERE list_has_any(string_split_regex(cst_gndr, '[^\p{L}\p{N}]+'), ['M', 'm'])
