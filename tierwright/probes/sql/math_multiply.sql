SELECT sls_quantity, sls_price, sls_quantity::BIGINT * sls_price AS line_value,
    count(*) AS row_count
FROM crm_sales_details GROUP BY ALL
