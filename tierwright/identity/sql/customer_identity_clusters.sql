WITH RECURSIVE uses AS (
    SELECT DISTINCT cst_key, cst_id FROM customer_versions
), reached(origin, cst_key) AS (
    SELECT cst_key, cst_key FROM uses
    UNION
    SELECT origin, other.cst_key
    FROM reached JOIN uses USING (cst_key) JOIN uses AS other USING (cst_id)
)
SELECT origin AS cst_key, min(reached.cst_key) AS cluster_key,
    count(DISTINCT reached.cst_key) AS key_count, count(DISTINCT cst_id) AS id_count
FROM reached JOIN uses USING (cst_key) GROUP BY origin
