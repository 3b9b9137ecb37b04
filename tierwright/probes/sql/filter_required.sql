SELECT raw.* FROM repaired_sales
