WITH ranked AS (
    SELECT product_key, revenue, row_number() OVER best_first AS revenue_rank,
        sum(revenue) OVER best_first AS cumulative_revenue, sum(revenue) OVER () AS total
    FROM (SELECT product_key, sum(sls_sales) AS revenue FROM gold_fact_sales GROUP BY ALL)
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_key)
)
SELECT * EXCLUDE (total), cumulative_revenue::DOUBLE / total AS cumulative_share,
    CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
        WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
