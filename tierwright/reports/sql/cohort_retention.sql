WITH cohorts AS (
    SELECT customer_key, min(order_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM dated_sales GROUP BY customer_key
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_key) AS active_customers,
    active_customers / cohort_size AS retention, coalesce(sum(sls_sales), 0) AS revenue
FROM dated_sales JOIN cohorts USING (customer_key)
GROUP BY cohort_month, months_since, cohort_size
