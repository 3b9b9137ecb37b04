SELECT order_number, customer_key, product_key, order_date_key, ship_date, due_date,
    sls_quantity, sls_price, sls_sales, customer_number, first_name, last_name, gender, country,
    prd_key, product_name, cat, subcat, prd_line,
    full_date AS order_date, year AS order_year, quarter AS order_quarter, weekday_name
FROM wide_sales LEFT JOIN gold_dim_date ON date_key = order_date_key
