WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_prd_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_sales_details', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_loc101', * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_loc101)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_cust_az12', * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT DISTINCT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_loc101',
        'erp_cust_az12', 'erp_px_cat_g1v2')
)
SELECT declared.table_name, declared.column_name, count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)), NULL) AS padded_count,
    if(is_text, count(*) FILTER (length(cell) > 50), NULL) AS too_wide_count,
    if(is_text, max(length(cell)), NULL)::INTEGER AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY declared.table_name, declared.column_name, is_text
