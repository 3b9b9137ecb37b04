SELECT 'bronze' AS layer, table_name AS object_name, rows_after AS row_count FROM load_bronze_layer
UNION ALL SELECT 'silver', table_name, silver_rows FROM loaded_rebuild_silver_layer
UNION ALL SELECT 'gold', view_name, row_count FROM loaded_publish_gold_layer
