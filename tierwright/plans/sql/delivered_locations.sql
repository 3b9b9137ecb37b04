SELECT fields[1] AS cid, fields[2] AS cntry,
    delivered_on, file_name
FROM delivered_lines WHERE feed = 'locations' AND outcome = 'accepted'
