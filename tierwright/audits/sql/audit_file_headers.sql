WITH headers(feed, names) AS (VALUES
    ('customers', ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_martial_status',
        'cst_gndr', 'cst_create_date']),
    ('products', ['prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt',
        'prd_end_dt']),
    ('sales', ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt',
        'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price']),
    ('locations', ['cid', 'cntry']),
    ('demographics', ['cid', 'bdate', 'gen']),
    ('categories', ['id', 'cat', 'subcat', 'maintenance'])
), compared AS (
    SELECT *, string_split(lower(trim(line_text, chr(65279) || ' ' || chr(13))), ',') AS written
    FROM extract_lines JOIN headers USING (feed)
)
SELECT feed, delivered_on, file_name, line_no,
    CASE WHEN written = names THEN if(line_no = 1, NULL, 'repeated')
        WHEN line_no <> 1 THEN NULL
        WHEN list_sort(written) = list_sort(names) THEN 'reordered'
        ELSE 'unrecognised' END AS issue,
    line_text
FROM compared WHERE issue IS NOT NULL
