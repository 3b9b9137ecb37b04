SELECT sls_order_dt AS order_date, count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS revenue
FROM distinct_sales GROUP BY ALL
