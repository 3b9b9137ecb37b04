WITH RECURSIVE grown(products, basket) AS (
    SELECT [item], basket FROM basket_contents
    UNION ALL
    SELECT list_append(products, item), basket
    FROM grown JOIN basket_contents USING (basket)
    WHERE item > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, item) >= 5
)
SELECT products, len(products)::INTEGER AS bundle_size, count(*) AS order_count
FROM grown WHERE len(products) >= 3 GROUP BY ALL
