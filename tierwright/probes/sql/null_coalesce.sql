SELECT gen, coalesce(gen, 'n/a') AS erp_gender, count(*) AS row_count
FROM join_customer_demographics GROUP BY ALL
