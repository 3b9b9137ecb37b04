-- Every delivered line with its fields, and whether a load skips, rejects or accepts it.
WITH bare AS (
    SELECT * REPLACE (
        if(ends_with(line_text, chr(13)), left(line_text, -1), line_text) AS line_text)
    FROM extract_lines
), split AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(line_text, ',')] AS fields,
        CASE feed WHEN 'customers' THEN 7 WHEN 'products' THEN 7 WHEN 'sales' THEN 9
            WHEN 'locations' THEN 2 WHEN 'demographics' THEN 3 WHEN 'categories' THEN 4 END AS width
    FROM bare
), faults AS (
    SELECT line_id, arg_min(column_name, place) AS column_name, arg_min(kind, place) AS kind
    FROM (SELECT *, fields[place] AS field FROM split JOIN feed_columns USING (feed))
    WHERE field IS NOT NULL AND NOT coalesce(CASE kind
        WHEN 'int' THEN regexp_full_match(field, '[+-]?[0-9]+')
            AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(field, '[+-]?[0-9]+')
            AND try_cast(field AS BIGINT) IS NOT NULL
        ELSE length(field) = 10 AND try_cast(field AS DATE)::VARCHAR = field
            OR kind = 'timestamp' AND length(field) = 19
                AND try_cast(field AS TIMESTAMP)::VARCHAR = field
    END, false)
    GROUP BY line_id
)
SELECT feed, delivered_on, file_name, line_no, line_text, fields,
    CASE WHEN width IS NULL THEN 'unknown_feed'
        WHEN len(fields) <> width THEN 'field_count'
        WHEN kind IN ('int', 'bigint') THEN 'bad_integer'
        WHEN kind IS NOT NULL THEN 'bad_date' END AS reason,
    if(len(fields) = width, column_name, NULL) AS bad_column,
    CASE WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
        WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome
FROM split LEFT JOIN faults USING (line_id)
