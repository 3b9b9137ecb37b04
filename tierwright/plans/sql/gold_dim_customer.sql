WITH combined(source_customer_id, customer_number, first_name, last_name, marital_status, gender,
        birthdate, country, create_date) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a'), bdate, cntry, cst_create_date
    FROM silver_customers
    LEFT JOIN silver_demographics AS person ON person.cid = cst_key
    LEFT JOIN silver_locations AS place ON place.cid = cst_key
)
SELECT row_number() OVER (ORDER BY source_customer_id NULLS FIRST, customer_number, gender,
    birthdate NULLS FIRST, country NULLS FIRST) AS customer_key, *
FROM combined
