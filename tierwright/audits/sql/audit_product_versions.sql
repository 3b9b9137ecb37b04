WITH followed AS (
    SELECT full_key, prd_id, prd_start_dt, prd_end_dt,
        (SELECT min(later.prd_start_dt) FROM product_versions AS later
            WHERE later.full_key = this.full_key AND later.prd_start_dt > this.prd_start_dt
        ) AS next_start
    FROM product_versions AS this
)
SELECT *, CASE WHEN prd_start_dt IS NULL THEN 'no_start'
    WHEN prd_end_dt < prd_start_dt THEN 'ends_before_start'
    WHEN next_start IS NULL THEN NULL
    WHEN prd_end_dt IS NULL THEN 'left_open'
    WHEN prd_end_dt::DATE >= next_start::DATE THEN 'overlap'
    WHEN prd_end_dt::DATE + 2 <= next_start::DATE THEN 'gap' END AS issue
FROM followed WHERE issue IS NOT NULL
