SELECT feed, delivered_on, sum(loaded_rows)::BIGINT AS loaded_rows,
    sum(rejected_lines)::BIGINT AS rejected_lines,
    (sum(sum(loaded_rows)) OVER (PARTITION BY feed ORDER BY delivered_on))::BIGINT AS rows_after
FROM load_new_files_once GROUP BY feed, delivered_on
