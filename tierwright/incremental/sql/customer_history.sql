WITH daily AS (
    SELECT *, (cst_id, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) AS state
    FROM customer_versions
    QUALIFY 1 = row_number() OVER (PARTITION BY cst_key, cst_create_date ORDER BY
        cst_id DESC NULLS LAST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
        cst_marital_status NULLS FIRST, cst_gndr)
), changed AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM
        (lag(state) OVER (PARTITION BY cst_key ORDER BY cst_create_date NULLS FIRST))
)
SELECT cst_key, (row_number() OVER by_date)::INTEGER AS version_no, cst_id, cst_firstname,
    cst_lastname, cst_marital_status, cst_gndr, cst_create_date AS valid_from,
    lead(cst_create_date) OVER by_date AS valid_to,
    version_no = count(*) OVER (PARTITION BY cst_key) AS is_current
FROM changed
WINDOW by_date AS (PARTITION BY cst_key ORDER BY cst_create_date NULLS FIRST)
