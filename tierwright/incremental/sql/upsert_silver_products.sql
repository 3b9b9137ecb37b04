-- A row last changed on the day its winning version first came.
SELECT * EXCLUDE (delivered_on, file_name), delivered_on AS changed_on FROM loaded_product_versions
QUALIFY 1 = row_number() OVER (PARTITION BY full_key ORDER BY
    prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, cat_id, prd_key, prd_nm NULLS FIRST,
    prd_cost, prd_line, prd_end_dt NULLS FIRST, delivered_on NULLS FIRST)
