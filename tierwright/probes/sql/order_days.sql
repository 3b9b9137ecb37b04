-- The date dimension, with the number of sales ordered on each day.
SELECT * FROM (SELECT sls_order_dt, count(*) AS row_count FROM distinct_sales GROUP BY ALL)
LEFT JOIN gold_dim_date ON full_date = sls_order_dt
