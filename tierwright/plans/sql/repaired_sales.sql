-- Every sales row that has its keys, cleaned, repeats included, with the row as it came in `raw`.
WITH valued AS (
    SELECT raw, sls_quantity::HUGEINT * abs(sls_price::HUGEINT) AS expected
    FROM crm_sales_details AS raw
    WHERE COLUMNS(['sls_ord_num', 'sls_prd_key', 'sls_cust_id']) IS NOT NULL
), dated AS (
    SELECT *, [
        if(regexp_full_match(n::VARCHAR, '[0-9]{8}'),
            try_strptime(n::VARCHAR, '%Y%m%d')::DATE, NULL)
        FOR n IN [raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt]] AS days
    FROM valued
)
SELECT trim(raw.sls_ord_num, ' ') AS sls_ord_num, trim(raw.sls_prd_key, ' ') AS sls_prd_key,
    raw.sls_cust_id AS sls_cust_id,
    days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
    try_cast(if(raw.sls_sales > 0 AND coalesce(raw.sls_sales = expected, true),
        raw.sls_sales, expected) AS DECIMAL(18, 2)) AS sls_sales,
    raw.sls_quantity AS sls_quantity,
    if(raw.sls_price > 0, raw.sls_price,
        raw.sls_sales::BIGINT // nullif(raw.sls_quantity, 0))::DECIMAL(18, 2) AS sls_price,
    raw
FROM dated
