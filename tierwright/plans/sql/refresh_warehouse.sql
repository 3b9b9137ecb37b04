SELECT order_number, customer_key, product_key, order_date_key, ship_date, due_date,
    sls_quantity, sls_price, sls_sales, customer_number, gender, country, prd_key, cat
FROM loaded_wide_sales
