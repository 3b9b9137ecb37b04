WITH totals AS (
    SELECT country, year(order_date)::INTEGER AS order_year, product_key, prd_key, product_name,
        coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS revenue
    FROM dated_sales GROUP BY ALL
)
SELECT country, order_year, (row_number() OVER market)::INTEGER AS sales_rank,
    * EXCLUDE (country, order_year)
FROM totals
WINDOW market AS (PARTITION BY country, order_year ORDER BY revenue DESC, product_key)
QUALIFY sales_rank <= 10
