SELECT join_name, key_value, if(right_rows IS NULL, 'crm', 'erp') AS found_in,
    coalesce(left_rows, right_rows) AS row_count
FROM join_key_counts
WHERE join_name IN ('demographics', 'location', 'category')
    AND (left_rows IS NULL OR right_rows IS NULL)
