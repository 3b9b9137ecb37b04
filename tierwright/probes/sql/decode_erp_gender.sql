SELECT raw_value AS gen, clean_value AS gender, row_count
FROM audit_code_values WHERE column_name = 'gen'
