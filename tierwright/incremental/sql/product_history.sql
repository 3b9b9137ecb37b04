WITH starts AS (
    SELECT * FROM product_versions
    QUALIFY 1 = row_number() OVER (PARTITION BY full_key, prd_start_dt ORDER BY
        prd_id DESC NULLS LAST, cat_id, prd_key, prd_nm NULLS FIRST, prd_cost, prd_line)
)
SELECT full_key, (row_number() OVER by_start)::INTEGER AS version_no, prd_id, cat_id, prd_key,
    prd_nm, prd_cost, prd_line, prd_start_dt AS valid_from,
    lead(prd_start_dt) OVER by_start AS valid_to,
    version_no = count(*) OVER (PARTITION BY full_key) AS is_current
FROM starts
WINDOW by_start AS (PARTITION BY full_key ORDER BY prd_start_dt NULLS FIRST)
