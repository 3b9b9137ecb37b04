SELECT CASE WHEN sls_sales IS NULL THEN 'missing'
        WHEN sls_sales < 1 THEN 'not_positive'
        WHEN sls_sales <> sls_quantity * abs(sls_price::BIGINT) THEN 'mismatch'
        ELSE 'kept' END AS verdict,
    count(*) AS row_count
FROM crm_sales_details GROUP BY ALL
