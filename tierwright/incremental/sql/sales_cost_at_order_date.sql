SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_quantity, sls_sales, prd_id,
    prd_cost AS unit_cost, sls_sales - (sls_quantity::HUGEINT * prd_cost)::DECIMAL(38, 2) AS margin
FROM distinct_sales AS sale
LEFT JOIN product_history ON prd_key = sls_prd_key AND valid_from::DATE <= sls_order_dt
QUALIFY 1 = row_number() OVER (PARTITION BY sale
    ORDER BY valid_from DESC, prd_id DESC NULLS LAST, full_key)
