WITH banded AS (
    SELECT *, (year(age(DATE '2025-01-01', birthdate)) // 10 * 10)::INTEGER AS age_band
    FROM wide_sales
)
SELECT grouping(country, gender, age_band)::INTEGER AS totals_mask, country, gender, age_band,
    count(DISTINCT customer_key) AS customer_count, count(DISTINCT order_number) AS order_count,
    coalesce(sum(sls_sales), 0) AS revenue
FROM banded GROUP BY CUBE (country, gender, age_band) HAVING count(*) > 0
