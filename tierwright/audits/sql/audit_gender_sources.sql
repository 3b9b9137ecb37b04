SELECT cst_gndr AS crm_gender, gen AS erp_gender,
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS resolved_gender,
    list_has_all([cst_gndr, gen], ['Female', 'Male']) AS is_conflict,
    count(DISTINCT cst_key) AS customer_count
FROM silver_customers LEFT JOIN silver_demographics ON cid = cst_key
GROUP BY ALL
