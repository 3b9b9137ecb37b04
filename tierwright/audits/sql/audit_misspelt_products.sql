WITH known AS (
    SELECT DISTINCT prd_key,
        nullif(regexp_replace(upper(prd_key), '[^\p{L}\p{N}]', '', 'g'), '') AS folded
    FROM silver_products
), unmatched AS (
    SELECT sls_prd_key, count(*) AS line_count, coalesce(sum(sls_sales), 0) AS lost_sales,
        regexp_replace(upper(sls_prd_key), '[^\p{L}\p{N}]', '', 'g') AS folded
    FROM distinct_sales WHERE sls_prd_key NOT IN (SELECT prd_key FROM known)
    GROUP BY sls_prd_key
)
SELECT sls_prd_key, min(prd_key) AS likely_key, count(*) AS candidate_keys, line_count, lost_sales
FROM unmatched JOIN known USING (folded)
GROUP BY ALL
