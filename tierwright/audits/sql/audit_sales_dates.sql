WITH cells AS (
    SELECT unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) AS column_name,
        unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS n, sls_order_dt AS ordered
    FROM crm_sales_details
)
SELECT column_name,
    CASE WHEN n IS NULL THEN 'null'
        WHEN n = 0 THEN 'zero'
        WHEN length(n::VARCHAR) <> 8 THEN 'wrong_length'
        WHEN n < 0 OR try_strptime(n::VARCHAR, '%Y%m%d') IS NULL THEN 'impossible'
        WHEN n < ordered AND length(ordered::VARCHAR) = 8
            AND try_strptime(ordered::VARCHAR, '%Y%m%d') IS NOT NULL THEN 'before_order'
        ELSE 'valid' END AS state,
    count(*) AS row_count, min(n) AS min_value, max(n) AS max_value
FROM cells GROUP BY ALL
