SELECT bdate, bdate > current_date AS in_future, count(*) AS row_count
FROM erp_cust_az12 GROUP BY bdate
