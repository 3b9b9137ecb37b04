SELECT 'dim_customer' AS view_name, count(*) AS row_count,
    count(DISTINCT customer_key) AS distinct_keys,
    (SELECT count(DISTINCT customer_key) FROM gold_fact_sales) AS keys_in_fact
FROM gold_dim_customer
UNION ALL
SELECT 'dim_product', count(*), count(DISTINCT product_key),
    (SELECT count(DISTINCT product_key) FROM gold_fact_sales)
FROM gold_dim_product
UNION ALL
SELECT 'dim_date', count(*), count(DISTINCT date_key),
    (SELECT count(DISTINCT order_date_key) FROM gold_fact_sales)
FROM gold_dim_date
UNION ALL
SELECT 'fact_sales', count(*), count(DISTINCT order_number), count(DISTINCT order_number)
FROM gold_fact_sales
