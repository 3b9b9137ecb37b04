WITH first_seen AS (
    SELECT * FROM loaded_customer_versions
    QUALIFY 1 = row_number() OVER (PARTITION BY cst_key ORDER BY
        delivered_on NULLS FIRST, cst_create_date DESC NULLS LAST, cst_id DESC NULLS LAST)
)
SELECT cst_key AS customer_number,
    row_number() OVER (ORDER BY delivered_on NULLS FIRST, cst_id NULLS FIRST, cst_key)
        AS customer_key,
    delivered_on AS assigned_on
FROM first_seen
