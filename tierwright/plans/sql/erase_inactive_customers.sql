SELECT *, customer_number IN (SELECT spelling FROM expired_numbers) AS erased
FROM erased_gold_dim_customer
