-- Every customer row that has a number, cleaned. Further input columns pass through.
SELECT cst_id, rtrim(cst_key, ' ') AS cst_key, trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname, trim(cst_martial_status, ' ') AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
    * EXCLUDE (cst_id, cst_key, cst_firstname, cst_lastname, cst_martial_status, cst_gndr)
FROM crm_cust_info AS raw WHERE raw.cst_key IS NOT NULL
