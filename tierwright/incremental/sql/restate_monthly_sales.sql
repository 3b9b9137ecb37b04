WITH added AS (
    SELECT added_on AS delivered_on, date_trunc('month', sls_order_dt)::DATE AS order_month,
        count(*) AS added_lines, coalesce(sum(sls_sales), 0) AS added_sales
    FROM merge_silver_sales GROUP BY ALL
)
SELECT *, (sum(added_lines) OVER so_far)::BIGINT AS total_lines,
    sum(added_sales) OVER so_far AS total_sales
FROM added
WINDOW so_far AS (PARTITION BY order_month ORDER BY delivered_on NULLS FIRST)
QUALIFY delivered_on IS NOT NULL
