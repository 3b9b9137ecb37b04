SELECT raw_value AS cst_gndr, clean_value AS gender, row_count
FROM audit_code_values WHERE column_name = 'cst_gndr'
