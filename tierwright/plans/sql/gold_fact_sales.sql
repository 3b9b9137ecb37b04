SELECT order_number, customer_key, product_key, order_date_key, ship_date, due_date,
    sls_quantity, sls_price, sls_sales
FROM wide_sales
