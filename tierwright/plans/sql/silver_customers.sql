SELECT *, TIMESTAMP '2025-01-01' AS dwh_create_date FROM customer_versions
QUALIFY 1 = row_number() OVER (PARTITION BY cst_key ORDER BY
    cst_create_date DESC NULLS LAST, cst_id DESC NULLS LAST, cst_firstname NULLS FIRST,
    cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr)
