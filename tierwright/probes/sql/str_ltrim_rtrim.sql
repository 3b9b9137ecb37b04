SELECT cst_lastname, ltrim(cst_lastname, ' ') AS left_trimmed,
    rtrim(cst_lastname, ' ') AS right_trimmed, trim(cst_lastname, ' ') AS trimmed,
    count(*) AS row_count
FROM crm_cust_info GROUP BY ALL
