WITH earlier AS (SELECT * EXCLUDE (customer_key) FROM gold_dim_customer),
later AS (SELECT * EXCLUDE (customer_key) FROM loaded_gold_dim_customer)
SELECT 'update_before' AS change_type, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT if(customer_number IN (SELECT customer_number FROM earlier), 'update_after', 'insert'), *
FROM (FROM later EXCEPT FROM earlier)
