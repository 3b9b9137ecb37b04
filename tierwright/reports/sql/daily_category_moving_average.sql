WITH daily AS (
    SELECT cat, order_date, sum(sls_sales) AS amount FROM dated_sales GROUP BY ALL
), every_day AS (
    SELECT cat,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS each_day
    FROM daily GROUP BY cat
), filled AS (
    SELECT every_day.cat, each_day AS order_date, coalesce(amount, 0) AS revenue
    FROM every_day
    LEFT JOIN daily ON daily.cat IS NOT DISTINCT FROM every_day.cat AND daily.order_date = each_day
)
SELECT *,
    avg(revenue) OVER (PARTITION BY cat ORDER BY order_date ROWS 6 PRECEDING) AS avg_7_days,
    avg(revenue) OVER (PARTITION BY cat ORDER BY order_date ROWS 27 PRECEDING) AS avg_28_days
FROM filled
