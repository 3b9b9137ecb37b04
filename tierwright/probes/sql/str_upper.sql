SELECT gen, upper(gen) AS upper_case, count(*) AS row_count FROM erp_cust_az12 GROUP BY ALL
