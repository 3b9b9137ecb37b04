WITH totals(subject, n, amount) AS (
    SELECT 'raw', count(*), sum(sls_sales::DECIMAL(38, 2)) FROM crm_sales_details
    UNION ALL SELECT 'keyed', count(*), sum(raw.sls_sales::DECIMAL(38, 2)) FROM repaired_sales
    UNION ALL SELECT 'repaired', count(*), sum(sls_sales) FROM repaired_sales
    UNION ALL SELECT 'silver', count(*), sum(sls_sales) FROM distinct_sales
    UNION ALL SELECT 'orphans', count(*), sum(sls_sales) FROM audit_orphan_sales
    UNION ALL SELECT 'fact', count(*), sum(sls_sales) FROM gold_fact_sales
), terms(step_no, step_name, subject, sign) AS (VALUES
    (1, 'bronze', 'raw', 1),
    (2, 'missing_key', 'keyed', 1), (2, 'missing_key', 'raw', -1),
    (3, 'repair', 'repaired', 1), (3, 'repair', 'keyed', -1),
    (4, 'duplicate', 'silver', 1), (4, 'duplicate', 'repaired', -1),
    (5, 'silver', 'silver', 1),
    (6, 'orphan', 'orphans', -1),
    (7, 'fanout', 'fact', 1), (7, 'fanout', 'silver', -1), (7, 'fanout', 'orphans', 1),
    (8, 'fact', 'fact', 1)
)
SELECT step_no, step_name, sum(sign * n)::BIGINT AS row_count,
    coalesce(sum(sign * amount), 0)::DECIMAL(38, 2) AS amount
FROM terms JOIN totals USING (subject) GROUP BY ALL
