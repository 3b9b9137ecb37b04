SELECT * FROM filter_required WHERE coalesce(sls_price, 0) <= 0
