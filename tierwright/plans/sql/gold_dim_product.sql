WITH combined AS (
    SELECT prd_id AS source_product_id, prd_key, cat_id, cat, subcat, maintenance,
        prd_nm AS product_name, prd_cost, prd_line, prd_start_dt, prd_end_dt
    FROM silver_products LEFT JOIN silver_categories ON id = cat_id
)
SELECT row_number() OVER (ORDER BY source_product_id NULLS FIRST, prd_key, cat_id, cat NULLS FIRST,
    subcat NULLS FIRST, maintenance NULLS FIRST, product_name NULLS FIRST, prd_cost, prd_line,
    prd_start_dt NULLS FIRST, prd_end_dt NULLS FIRST) AS product_key, *
FROM combined
