WITH seen(spelling, origin) AS (
    SELECT cst_key, 'crm' FROM silver_customers
    UNION ALL SELECT cid, 'location' FROM silver_locations
    UNION ALL SELECT cid, 'demographic' FROM silver_demographics
)
SELECT spelling, upper(trim(spelling, ' ')) AS folded_key,
    count(*) FILTER (origin = 'crm') AS crm_rows,
    count(*) FILTER (origin = 'location') AS location_rows,
    count(*) FILTER (origin = 'demographic') AS demographic_rows
FROM seen GROUP BY spelling
QUALIFY count(*) OVER (PARTITION BY folded_key) > 1
