-- The columns of each feed that are not plain text, with their positions.
SELECT * FROM (VALUES
    ('customers', 1, 'cst_id', 'bigint'),
    ('customers', 7, 'cst_create_date', 'date'),
    ('products', 1, 'prd_id', 'bigint'),
    ('products', 4, 'prd_cost', 'int'),
    ('products', 6, 'prd_start_dt', 'timestamp'),
    ('products', 7, 'prd_end_dt', 'timestamp'),
    ('sales', 3, 'sls_cust_id', 'bigint'),
    ('sales', 4, 'sls_order_dt', 'int'),
    ('sales', 5, 'sls_ship_dt', 'int'),
    ('sales', 6, 'sls_due_dt', 'int'),
    ('sales', 7, 'sls_sales', 'int'),
    ('sales', 8, 'sls_quantity', 'int'),
    ('sales', 9, 'sls_price', 'int'),
    ('demographics', 2, 'bdate', 'date')
) AS typed(feed, place, column_name, kind)
