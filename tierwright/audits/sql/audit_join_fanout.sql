SELECT *, left_rows * (right_rows - 1) AS extra_rows
FROM join_key_counts WHERE left_rows >= 1 AND right_rows >= 2
