WITH cells(feed, came_on, column_name, text) AS (
    SELECT 'customers', *
    FROM (SELECT COLUMNS(* EXCLUDE file_name)::VARCHAR FROM loaded_crm_cust_info)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE delivered_on)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT COLUMNS(* EXCLUDE file_name)::VARCHAR FROM loaded_crm_prd_info)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE delivered_on)))
    UNION ALL
    SELECT 'sales', *
    FROM (SELECT COLUMNS(* EXCLUDE file_name)::VARCHAR FROM loaded_crm_sales_details)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE delivered_on)))
    UNION ALL
    SELECT 'locations', *
    FROM (SELECT COLUMNS(* EXCLUDE file_name)::VARCHAR FROM loaded_erp_loc101)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE delivered_on)))
    UNION ALL
    SELECT 'demographics', *
    FROM (SELECT COLUMNS(* EXCLUDE file_name)::VARCHAR FROM loaded_erp_cust_az12)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE delivered_on)))
    UNION ALL
    SELECT 'categories', *
    FROM (SELECT COLUMNS(* EXCLUDE file_name)::VARCHAR FROM loaded_erp_px_cat_g1v2)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE delivered_on)))
), counted AS (
    SELECT feed, delivered_on, column_name, kind, text,
        count(*) FILTER (came_on = delivered_on) AS new, count(*) - new AS old
    FROM cells
    JOIN (SELECT DISTINCT feed, came_on AS delivered_on FROM cells) USING (feed)
    LEFT JOIN feed_columns USING (feed, column_name)
    WHERE coalesce(came_on, '') <= delivered_on GROUP BY ALL
), shares AS (
    SELECT *, if(text IS NULL, NULL,
        new / nullif(sum(new) FILTER (text IS NOT NULL) OVER batch, 0)
        - old / nullif(sum(old) FILTER (text IS NOT NULL) OVER batch, 0)) AS gap
    FROM counted WINDOW batch AS (PARTITION BY feed, delivered_on, column_name)
), running AS (
    SELECT *, sum(gap) OVER (PARTITION BY feed, delivered_on, column_name
        ORDER BY if(kind LIKE '%int', try_cast(text AS BIGINT), NULL), text) AS gap_so_far
    FROM shares
)
SELECT feed, delivered_on::DATE AS delivered_on, column_name,
    sum(new)::BIGINT AS batch_rows, sum(old)::BIGINT AS baseline_rows,
    sum(if(text IS NULL, new, 0))::BIGINT AS batch_nulls,
    sum(if(text IS NULL, old, 0))::BIGINT AS baseline_nulls,
    count(text) FILTER (old = 0) AS new_values,
    if(any_value(kind) IS NULL, sum(abs(gap)) / 2, max(abs(gap_so_far))) AS distance
FROM running GROUP BY ALL
