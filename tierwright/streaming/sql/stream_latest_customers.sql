SELECT * EXCLUDE (dwh_create_date)
FROM silver_customers
JOIN (SELECT cst_key, count(*) AS rows_seen FROM customer_versions GROUP BY ALL) USING (cst_key)
