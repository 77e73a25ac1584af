SELECT c.cst_id, c.full_name, c.country, c.create_date, c.age
FROM dim_customer c
WHERE NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.cst_id = c.cst_id)
