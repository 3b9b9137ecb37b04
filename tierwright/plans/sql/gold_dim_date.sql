SELECT * FROM calendar_days WHERE full_date IN (SELECT sls_order_dt FROM distinct_sales)
