-- The calendar fields of every day from the first to the last date in the cleaned sales.
WITH span AS (
    SELECT min(least(sls_order_dt, sls_ship_dt, sls_due_dt)) AS first_day,
        max(greatest(sls_order_dt, sls_ship_dt, sls_due_dt)) AS last_day
    FROM distinct_sales
)
SELECT full_date, strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
    year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter,
    month(full_date)::INTEGER AS month, monthname(full_date) AS month_name,
    day(full_date)::INTEGER AS day, (dayofweek(full_date) + 1)::INTEGER AS weekday_number,
    dayname(full_date) AS weekday_name
FROM (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS full_date
    FROM span)
