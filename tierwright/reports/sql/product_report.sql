WITH sold AS (
    SELECT product_key, article.prd_key, article.cat, article.prd_cost,
        count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
        coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS revenue,
        max(order_date) AS last_order_date
    FROM gold_dim_product AS article LEFT JOIN wide_sales USING (product_key)
    GROUP BY ALL
)
SELECT * EXCLUDE (prd_cost, last_order_date),
    revenue - (units::HUGEINT * prd_cost)::DECIMAL(38, 2) AS margin, last_order_date,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY cat), 0) AS category_share
FROM sold
