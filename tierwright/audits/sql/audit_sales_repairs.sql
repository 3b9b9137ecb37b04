WITH classed AS (
    SELECT *, [coalesce(['negative', 'zero', 'positive'][sign(n) + 2], 'null')
        FOR n IN [raw.sls_sales, raw.sls_quantity, raw.sls_price]] AS states
    FROM repaired_sales
)
SELECT states[1] AS amount_state, states[2] AS quantity_state, states[3] AS price_state,
    count(*) AS row_count,
    count(*) FILTER (sls_sales IS DISTINCT FROM raw.sls_sales) AS amounts_changed,
    count(*) FILTER (sls_price IS DISTINCT FROM raw.sls_price) AS prices_changed,
    coalesce(sum(raw.sls_sales), 0)::DECIMAL(38, 2) AS raw_sales,
    coalesce(sum(sls_sales), 0) AS clean_sales,
    count(*) FILTER ((sls_sales = sls_quantity * sls_price::DECIMAL(38, 2)) IS NOT TRUE)
        AS still_inconsistent
FROM classed GROUP BY ALL
