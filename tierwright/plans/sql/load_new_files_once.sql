SELECT feed, delivered_on, file_name, count(*) AS total_lines,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines,
    count(*) FILTER (outcome = 'accepted') AS loaded_rows
FROM delivered_lines WHERE reason IS DISTINCT FROM 'unknown_feed'
GROUP BY ALL
