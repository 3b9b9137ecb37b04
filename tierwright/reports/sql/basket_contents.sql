SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS item FROM distinct_sales
