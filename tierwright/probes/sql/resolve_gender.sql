SELECT cst_gndr, gen, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, count(*) AS row_count
FROM join_customer_demographics GROUP BY ALL
