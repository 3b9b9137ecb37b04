SELECT sls_sales, sls_quantity, sls_price,
    try_cast(if(sls_sales > 0 AND coalesce(sls_sales = expected, true), sls_sales, expected)
        AS DECIMAL(18, 2)) AS amount,
    count(*) AS row_count
FROM (SELECT *, sls_quantity * abs(sls_price::HUGEINT) AS expected FROM crm_sales_details)
GROUP BY ALL
