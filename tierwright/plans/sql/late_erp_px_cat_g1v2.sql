SELECT * FROM bronze_categories
