WITH yearly AS (
    SELECT cat, product_key, year(order_date)::INTEGER AS order_year,
        coalesce(sum(sls_sales), 0) AS amount, coalesce(sum(sls_quantity), 0) AS units
    FROM dated_sales GROUP BY ALL
), paired AS (
    SELECT coalesce(now.cat, was.cat) AS cat, coalesce(now.order_year, was.order_year + 1) AS year,
        coalesce(was.amount, 0) AS old, coalesce(now.amount, 0) AS new,
        CASE WHEN was.units IS NULL THEN 'gained' WHEN now.units IS NULL THEN 'lost'
            WHEN least(now.units, was.units) <= 0 THEN 'other' ELSE 'priced' END AS kind,
        (now.units - was.units) * (was.amount * 100)::HUGEINT AS cents,
        if(kind = 'priced', sign(cents) * ((2 * abs(cents) + was.units) // (2 * was.units)), 0)
            ::DECIMAL(36, 0) * 0.01 AS volume
    FROM yearly AS now FULL JOIN yearly AS was
        ON now.product_key = was.product_key AND now.order_year = was.order_year + 1
)
SELECT cat, year AS order_year, sum(old) AS previous_revenue, sum(new) AS revenue,
    sum(volume) AS volume_effect, sum(if(kind = 'priced', new - old - volume, 0)) AS price_effect,
    sum(if(kind = 'gained', new, 0)) AS gained_effect,
    sum(if(kind = 'lost', -old, 0)) AS lost_effect,
    sum(if(kind = 'other', new - old, 0)) AS other_effect
FROM paired WHERE year <= (SELECT max(order_year) FROM yearly) GROUP BY ALL
