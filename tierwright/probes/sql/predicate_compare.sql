SELECT sls_order_dt = 0 AS date_is_zero,
    sls_sales <> sls_quantity * abs(sls_price::BIGINT) AS amount_differs,
    sls_sales > 0 AS amount_is_positive, sls_price <= 0 AS price_is_not_positive,
    count(*) AS row_count
FROM crm_sales_details GROUP BY ALL
