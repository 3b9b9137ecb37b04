SELECT bdate, if(bdate <= DATE '2025-01-01', bdate, NULL) AS birthdate, count(*) AS row_count
FROM erp_cust_az12 GROUP BY ALL
