WITH monthly AS (
    SELECT order_month, count(DISTINCT order_number) AS order_count,
        count(DISTINCT customer_key) AS customer_count,
        coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS revenue
    FROM dated_sales GROUP BY ALL
)
SELECT this.*,
    sum(this.revenue) OVER (PARTITION BY year(this.order_month) ORDER BY this.order_month)
        AS ytd_revenue,
    (this.revenue - last_month.revenue)::DOUBLE / nullif(last_month.revenue, 0) AS month_growth,
    (this.revenue - last_year.revenue)::DOUBLE / nullif(last_year.revenue, 0) AS year_growth
FROM monthly AS this
LEFT JOIN monthly AS last_month ON last_month.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS last_year ON last_year.order_month = this.order_month - INTERVAL 1 YEAR
