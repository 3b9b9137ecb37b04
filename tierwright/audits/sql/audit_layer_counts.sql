SELECT unnest(['bronze.', 'silver.']) || counted.table_name AS table_name,
    unnest([bronze_rows, silver_rows]) AS row_count
FROM rebuild_silver_layer AS counted WHERE starts_with(counted.table_name, 'crm_')
