SELECT sls_ord_num, count(*) AS line_count, count(DISTINCT sls_cust_id) AS customer_count,
    count(DISTINCT sls_order_dt) AS date_count, count(*) - count(sls_order_dt) AS undated_lines,
    coalesce(sum(sls_sales), 0) AS order_sales
FROM distinct_sales GROUP BY sls_ord_num
HAVING customer_count > 1 OR date_count > 1 OR date_count > 0 AND undated_lines > 0
