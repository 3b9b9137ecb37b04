WITH contents AS (
    SELECT feed, delivered_on, file_name, count(*) AS line_count,
        list_sort(list(line_no || ':' || rtrim(line_text, chr(13)))) AS content
    FROM extract_lines WHERE line_no <> 1 GROUP BY feed, delivered_on, file_name
)
SELECT feed, delivered_on, file_name, line_count,
    first_value(delivered_on) OVER copies AS first_delivered_on,
    first_value(file_name) OVER copies AS first_file_name
FROM contents
WINDOW copies AS (PARTITION BY feed, content ORDER BY delivered_on, file_name)
QUALIFY row_number() OVER copies > 1
