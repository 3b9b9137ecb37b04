WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_contents
), pairs AS (
    SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_orders,
        a.baskets AS orders_a, b.baskets AS orders_b
    FROM held AS a JOIN held AS b ON a.basket = b.basket AND a.item < b.item
    GROUP BY ALL HAVING pair_orders >= 3
)
SELECT *, pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT basket) FROM basket_contents) / (orders_a * orders_b)
        AS lift
FROM pairs
