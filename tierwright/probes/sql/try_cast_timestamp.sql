SELECT written,
    if(regexp_full_match(written, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?'),
        try_cast(written AS TIMESTAMP), NULL) AS prd_start_dt,
    count(*) AS row_count
FROM (SELECT string_split(line_text, ',')[6] AS written
    FROM delivered_lines WHERE feed = 'products')
GROUP BY ALL
