WITH priced AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_price,
        (median(sls_price) OVER (PARTITION BY sls_prd_key))::DECIMAL(18, 2) AS median_price
    FROM distinct_sales WHERE sls_price > 0
)
SELECT *, if(sls_price > median_price, 'high', 'low') AS direction
FROM priced WHERE sls_price > 3 * median_price OR 3 * sls_price < median_price
