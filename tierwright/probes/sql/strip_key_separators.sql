SELECT cid, rtrim(translate(cid, '-', ''), ' ') AS customer_number, count(*) AS row_count
FROM erp_loc101 GROUP BY ALL
