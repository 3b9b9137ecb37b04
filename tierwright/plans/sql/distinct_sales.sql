SELECT DISTINCT * EXCLUDE (raw) FROM repaired_sales
