SELECT sls_order_dt,
    if(sls_order_dt BETWEEN 10000000 AND 99999999,
        try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS order_date,
    count(*) AS row_count
FROM crm_sales_details GROUP BY ALL
