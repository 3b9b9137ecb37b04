SELECT * FROM loaded_crm_sales_details WHERE delivered_on IS DISTINCT FROM DATE '2024-11-30'
