-- The sales that have an order date, with the first day of its month.
SELECT *, date_trunc('month', order_date)::DATE AS order_month
FROM wide_sales WHERE order_date IS NOT NULL
