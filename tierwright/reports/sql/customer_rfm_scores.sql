WITH habits AS (
    SELECT customer_key, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_number) AS frequency, coalesce(sum(sls_sales), 0) AS monetary
    FROM dated_sales GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM habits
