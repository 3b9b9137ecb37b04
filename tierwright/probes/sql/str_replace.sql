SELECT cid, translate(cid, '-', '') AS replaced, count(*) AS row_count FROM erp_loc101 GROUP BY ALL
