WITH earlier AS (SELECT * EXCLUDE (product_key) FROM gold_dim_product),
    later AS (SELECT * EXCLUDE (product_key) FROM loaded_gold_dim_product)
SELECT 'update_before' AS change_type, * FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
UNION ALL
SELECT if([cat_id, prd_key] IN (SELECT [cat_id, prd_key] FROM earlier), 'update_after', 'insert'), *
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
