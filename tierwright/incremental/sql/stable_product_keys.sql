WITH first_seen AS (
    SELECT * FROM loaded_product_versions
    QUALIFY 1 = row_number() OVER (PARTITION BY full_key ORDER BY
        delivered_on NULLS FIRST, prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST)
)
SELECT full_key,
    row_number() OVER (ORDER BY delivered_on NULLS FIRST, prd_id NULLS FIRST, full_key)
        AS product_key,
    delivered_on AS assigned_on
FROM first_seen
