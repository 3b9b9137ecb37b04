SELECT * FROM loaded_crm_prd_info WHERE delivered_on IS DISTINCT FROM DATE '2024-11-30'
