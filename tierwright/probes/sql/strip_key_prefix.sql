SELECT cid, rtrim(regexp_replace(cid, '^NAS', '', 'i'), ' ') AS customer_number,
    count(*) AS row_count
FROM erp_cust_az12 GROUP BY ALL
