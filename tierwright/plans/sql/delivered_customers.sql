SELECT try_cast(fields[1] AS BIGINT) AS cst_id, fields[2] AS cst_key, fields[3] AS cst_firstname,
    fields[4] AS cst_lastname, fields[5] AS cst_martial_status, fields[6] AS cst_gndr,
    try_cast(fields[7] AS DATE) AS cst_create_date, delivered_on, file_name
FROM delivered_lines WHERE feed = 'customers' AND outcome = 'accepted'
