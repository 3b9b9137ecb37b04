SELECT * EXCLUDE (raw),
    if(bool_or(raw.delivered_on IS NULL), NULL, min(raw.delivered_on)) AS added_on
FROM loaded_repaired_sales GROUP BY ALL
