-- A row last changed on the day its winning version first came.
SELECT * EXCLUDE (delivered_on, file_name), delivered_on AS changed_on FROM loaded_customer_versions
QUALIFY 1 = row_number() OVER (PARTITION BY cst_key ORDER BY
    cst_create_date DESC NULLS LAST, cst_id DESC NULLS LAST, cst_firstname NULLS FIRST,
    cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr, delivered_on NULLS FIRST)
