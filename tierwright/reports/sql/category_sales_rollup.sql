SELECT (3 - grouping(cat) - grouping(subcat) - grouping(prd_line))::INTEGER AS depth,
    cat, subcat, prd_line, count(*) AS line_count, count(DISTINCT order_number) AS order_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS revenue,
    coalesce(sum(sls_quantity::HUGEINT * prd_cost), 0)::DECIMAL(38, 2) AS cost,
    revenue - cost AS margin
FROM wide_sales GROUP BY ROLLUP (cat, subcat, prd_line) HAVING count(*) > 0
