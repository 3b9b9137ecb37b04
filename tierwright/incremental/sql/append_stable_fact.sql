WITH stages AS (
    SELECT DATE '-infinity' AS as_of UNION SELECT delivered_on FROM extract_lines
), buyers AS (
    SELECT as_of, cst_id AS sls_cust_id, cst_key AS customer_number
    FROM stages JOIN loaded_customer_versions ON coalesce(delivered_on <= as_of, true)
    QUALIFY 1 = row_number() OVER (PARTITION BY as_of, cst_key
        ORDER BY cst_create_date DESC NULLS LAST, cst_id DESC NULLS LAST)
), articles AS (
    SELECT as_of, prd_key AS sls_prd_key, full_key
    FROM stages JOIN loaded_product_versions ON coalesce(delivered_on <= as_of, true)
    QUALIFY 1 = row_number() OVER (PARTITION BY as_of, full_key
        ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, cat_id, prd_key)
)
SELECT sls_ord_num AS order_number, customer_key, product_key,
    strftime(sls_order_dt, '%Y%m%d')::INTEGER AS order_date_key, sls_ship_dt AS ship_date,
    sls_due_dt AS due_date, sls_quantity, sls_price, sls_sales,
    nullif(as_of, DATE '-infinity') AS posted_on
FROM merge_silver_sales AS sale
JOIN buyers USING (sls_cust_id)
JOIN articles USING (sls_prd_key, as_of)
JOIN stable_customer_keys USING (customer_number)
JOIN stable_product_keys USING (full_key)
WHERE coalesce(added_on <= as_of, true)
QUALIFY as_of = min(as_of) OVER (PARTITION BY sale)
