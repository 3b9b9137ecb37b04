WITH coded(column_name, raw_value) AS (
    SELECT 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'cst_martial_status', cst_martial_status FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'cntry', cntry FROM erp_loc101
    UNION ALL SELECT 'gen', gen FROM erp_cust_az12
), meanings(coded_column, code, meaning) AS (VALUES
    ('cst_gndr', 'F', 'Female'), ('cst_gndr', 'M', 'Male'),
    ('gen', 'F', 'Female'), ('gen', 'FEMALE', 'Female'),
    ('gen', 'M', 'Male'), ('gen', 'MALE', 'Male'),
    ('prd_line', 'M', 'Mountain'), ('prd_line', 'R', 'Road'),
    ('prd_line', 'S', 'Other Sales'), ('prd_line', 'T', 'Touring'),
    ('cntry', 'DE', 'Germany'), ('cntry', 'US', 'United States'), ('cntry', 'USA', 'United States')
)
SELECT column_name, raw_value,
    CASE column_name WHEN 'cst_martial_status' THEN trim(raw_value, ' ')
        WHEN 'cntry' THEN coalesce(meaning, nullif(trim(raw_value, ' '), ''), 'n/a')
        ELSE coalesce(meaning, 'n/a') END AS clean_value,
    count(*) AS row_count
FROM coded LEFT JOIN meanings ON coded_column = column_name AND code = upper(trim(raw_value, ' '))
GROUP BY ALL
