SELECT full_date, count(sls_order_dt) AS open_lines, coalesce(sum(sls_sales), 0) AS open_sales,
    count(*) FILTER (sls_due_dt < full_date) AS overdue_lines
FROM gold_dim_date
LEFT JOIN distinct_sales
    ON sls_order_dt <= full_date AND coalesce(sls_ship_dt, DATE 'infinity') > full_date
GROUP BY full_date
