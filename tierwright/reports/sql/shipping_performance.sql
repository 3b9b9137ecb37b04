WITH grouped AS (
    SELECT country, order_month, count(*) AS line_count,
        count(*) FILTER (ship_date >= order_date) AS shipped_lines,
        count(*) FILTER (ship_date >= order_date AND ship_date > due_date) AS late_lines,
        list_sort(list((ship_date - order_date)::INTEGER) FILTER (ship_date >= order_date)) AS waits
    FROM dated_sales GROUP BY ALL
)
SELECT * EXCLUDE (waits), list_avg(waits) AS avg_days,
    waits[(shipped_lines + 1) // 2] AS median_days,
    waits[(shipped_lines * 9 + 9) // 10] AS p90_days
FROM grouped
