WITH paced AS (
    SELECT *,
        order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM wide_sales
)
SELECT customer_key, buyer.customer_number, buyer.country,
    count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM gold_dim_customer AS buyer LEFT JOIN paced USING (customer_key)
GROUP BY ALL
