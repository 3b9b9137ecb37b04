SELECT prd_key, prd_key[:5] AS head, prd_key[6:6] AS separator, prd_key[7:] AS tail,
    count(*) AS row_count
FROM crm_prd_info GROUP BY ALL
