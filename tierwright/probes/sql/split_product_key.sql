SELECT prd_key, rtrim(translate(prd_key[:5], '-', '_'), ' ') AS cat_id,
    rtrim(prd_key[7:], ' ') AS short_key, count(*) AS row_count
FROM crm_prd_info GROUP BY ALL
