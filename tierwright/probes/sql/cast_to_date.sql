SELECT sls_ship_dt,
    if(sls_ship_dt BETWEEN 10000000 AND 99999999,
        try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS ship_date,
    ship_date IS NULL AND length(sls_ship_dt::VARCHAR) = 8 AS impossible, count(*) AS row_count
FROM crm_sales_details GROUP BY sls_ship_dt
