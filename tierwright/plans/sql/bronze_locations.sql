SELECT * EXCLUDE (delivered_on, file_name) FROM delivered_locations
