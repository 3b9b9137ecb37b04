SELECT fields[1] AS id, fields[2] AS cat, fields[3] AS subcat, fields[4] AS maintenance,
    delivered_on, file_name
FROM delivered_lines WHERE feed = 'categories' AND outcome = 'accepted'
