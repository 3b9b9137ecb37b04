SELECT * FROM distinct_sales
