SELECT full_key, prd_id, valid_from AS prd_start_dt FROM product_history WHERE is_current
