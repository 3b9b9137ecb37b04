-- Every product row that has a key, cleaned. Further input columns pass through.
SELECT trim(raw.prd_key, ' ') AS full_key, prd_id,
    rtrim(translate(raw.prd_key[:5], '-', '_'), ' ') AS cat_id,
    rtrim(raw.prd_key[7:], ' ') AS prd_key, trim(prd_nm, ' ') AS prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[
        upper(trim(prd_line, ' '))], 'n/a') AS prd_line,
    * EXCLUDE (prd_id, prd_key, prd_nm, prd_cost, prd_line)
FROM crm_prd_info AS raw WHERE raw.prd_key IS NOT NULL
