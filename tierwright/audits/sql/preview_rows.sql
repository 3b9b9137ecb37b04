SELECT * FROM distinct_sales ORDER BY ALL NULLS FIRST LIMIT 10
