WITH days AS (
    SELECT DISTINCT delivered_on AS as_of FROM extract_lines
), known_ids AS (
    SELECT DISTINCT as_of, cst_id AS sls_cust_id
    FROM days JOIN loaded_customer_versions ON coalesce(delivered_on <= as_of, true)
    QUALIFY 1 = row_number() OVER (PARTITION BY as_of, cst_key
        ORDER BY cst_create_date DESC NULLS LAST, cst_id DESC NULLS LAST)
), known_keys AS (
    SELECT DISTINCT as_of, prd_key AS sls_prd_key, as_of AS complete_on
    FROM days JOIN loaded_product_versions ON coalesce(delivered_on <= as_of, true)
    QUALIFY 1 = row_number() OVER (PARTITION BY as_of, full_key
        ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, cat_id, prd_key)
)
SELECT parked.* EXCLUDE (missing), min(complete_on) AS released_on
FROM audit_orphan_sales AS parked
LEFT JOIN known_ids USING (sls_cust_id)
LEFT JOIN known_keys USING (sls_prd_key, as_of)
GROUP BY ALL
