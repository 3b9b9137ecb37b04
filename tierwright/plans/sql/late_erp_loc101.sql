SELECT * FROM bronze_locations
