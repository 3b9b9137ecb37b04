WITH counted AS (
    SELECT table_name, early.bronze_rows AS landed, early.silver_rows AS cleaned,
        late.silver_rows AS patched, whole.bronze_rows AS loaded, whole.silver_rows AS rebuilt
    FROM rebuild_silver_layer AS early
    JOIN late_rebuild_silver_layer AS late USING (table_name)
    JOIN loaded_rebuild_silver_layer AS whole USING (table_name)
)
SELECT 'built' AS stage, table_name, landed AS bronze_rows, cleaned AS silver_rows,
    0::BIGINT AS default_stamped
FROM counted
UNION ALL SELECT 'inserted', table_name, loaded, cleaned + patched, patched FROM counted
UNION ALL SELECT 'dropped', table_name, loaded, NULL, NULL FROM counted
UNION ALL SELECT 'rebuilt', table_name, loaded, rebuilt, 0 FROM counted
