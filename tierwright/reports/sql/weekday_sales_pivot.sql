SELECT year, quarter, prd_line,
    coalesce(sum(sls_sales) FILTER (weekday_name = 'Sunday'), 0) AS sunday,
    coalesce(sum(sls_sales) FILTER (weekday_name = 'Monday'), 0) AS monday,
    coalesce(sum(sls_sales) FILTER (weekday_name = 'Tuesday'), 0) AS tuesday,
    coalesce(sum(sls_sales) FILTER (weekday_name = 'Wednesday'), 0) AS wednesday,
    coalesce(sum(sls_sales) FILTER (weekday_name = 'Thursday'), 0) AS thursday,
    coalesce(sum(sls_sales) FILTER (weekday_name = 'Friday'), 0) AS friday,
    coalesce(sum(sls_sales) FILTER (weekday_name = 'Saturday'), 0) AS saturday,
    coalesce(sum(sls_sales), 0) AS revenue
FROM wide_sales JOIN gold_dim_date ON date_key = order_date_key
GROUP BY ALL
