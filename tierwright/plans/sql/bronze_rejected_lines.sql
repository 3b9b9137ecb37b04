SELECT file_name, line_no, feed, reason, bad_column, line_text
FROM delivered_lines WHERE outcome = 'rejected'
