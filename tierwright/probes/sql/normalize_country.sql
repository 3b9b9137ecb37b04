SELECT raw_value AS cntry, clean_value AS country, row_count
FROM audit_code_values WHERE column_name = 'cntry'
