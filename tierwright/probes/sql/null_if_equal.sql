SELECT sls_quantity, nullif(sls_quantity, 0) AS divisor, count(*) AS row_count
FROM crm_sales_details GROUP BY ALL
