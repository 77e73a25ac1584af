SELECT d.year, c.country,
       CAST(count(DISTINCT s.cst_id) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS orders
FROM fact_sales s
JOIN dim_customer c ON s.cst_id = c.cst_id
JOIN dim_date d ON s.sls_date_id = d.date_key
GROUP BY d.year, c.country
