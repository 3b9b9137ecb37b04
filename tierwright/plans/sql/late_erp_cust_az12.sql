SELECT * FROM bronze_demographics
