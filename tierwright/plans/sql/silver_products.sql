SELECT * EXCLUDE (full_key), TIMESTAMP '2025-01-01' AS dwh_create_date FROM product_versions
QUALIFY 1 = row_number() OVER (PARTITION BY full_key ORDER BY
    prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, cat_id, prd_key, prd_nm NULLS FIRST,
    prd_cost, prd_line, prd_end_dt NULLS FIRST)
