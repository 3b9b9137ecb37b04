SELECT written,
    if(regexp_full_match(written, '[+-]?[0-9]+'), try_cast(written AS INTEGER), NULL)
        AS sls_quantity,
    count(*) AS row_count
FROM (SELECT string_split(line_text, ',')[8] AS written FROM delivered_lines WHERE feed = 'sales')
GROUP BY ALL
