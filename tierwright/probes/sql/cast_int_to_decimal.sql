SELECT sls_sales, sls_sales::DECIMAL(18, 2) AS amount, count(*) AS row_count
FROM crm_sales_details GROUP BY ALL
