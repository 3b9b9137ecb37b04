SELECT sls_due_dt, sls_due_dt::VARCHAR AS printed, count(*) AS row_count
FROM crm_sales_details GROUP BY ALL
