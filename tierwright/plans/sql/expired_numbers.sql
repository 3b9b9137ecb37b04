-- The customer numbers with no version and no sale since 2022, and every way they are spelled.
WITH spelled AS (
    SELECT spelling, regexp_replace(translate(spelling,
        'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '^(NAS)+', '') AS number
    FROM (SELECT cst_key AS spelling FROM crm_cust_info
        UNION SELECT cid FROM erp_loc101 UNION SELECT cid FROM erp_cust_az12)
), buyers AS (
    SELECT DISTINCT sls_cust_id FROM distinct_sales
    WHERE sls_order_dt IS NULL OR sls_order_dt >= DATE '2022-01-01'
)
SELECT * FROM spelled WHERE number <> '' AND number IN (
    SELECT number FROM crm_cust_info JOIN spelled ON spelling = cst_key
    LEFT JOIN buyers ON sls_cust_id = cst_id
    GROUP BY number HAVING max(cst_create_date) < DATE '2022-01-01' AND count(sls_cust_id) = 0)
