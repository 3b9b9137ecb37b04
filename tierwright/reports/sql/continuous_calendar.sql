SELECT *,
    (SELECT count(*) FROM distinct_sales WHERE sls_order_dt = full_date) AS ordered_lines,
    (SELECT count(*) FROM distinct_sales WHERE sls_ship_dt = full_date) AS shipped_lines,
    (SELECT count(*) FROM distinct_sales WHERE sls_due_dt = full_date) AS due_lines
FROM calendar_days
