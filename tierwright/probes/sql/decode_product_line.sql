SELECT raw_value AS prd_line, clean_value AS line_name, row_count
FROM audit_code_values WHERE column_name = 'prd_line'
