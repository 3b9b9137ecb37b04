SELECT column_name, raw_value, count(*) AS row_count, min(sls_ord_num) AS first_order_number
FROM (
    SELECT sls_ord_num, unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) AS column_name,
        unnest([raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt]) AS raw_value,
        unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS parsed
    FROM repaired_sales)
WHERE length(raw_value::VARCHAR) = 8 AND parsed IS NULL
GROUP BY ALL
