SELECT fields[1] AS cid, try_cast(fields[2] AS DATE) AS bdate, fields[3] AS gen,
    delivered_on, file_name
FROM delivered_lines WHERE feed = 'demographics' AND outcome = 'accepted'
