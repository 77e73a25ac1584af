SELECT d.year, c.gender, c.marital_status,
       CAST(count(DISTINCT s.cst_id) AS BIGINT) AS customers,
       CAST(sum(s.sls_price) AS BIGINT) AS total_revenue
FROM fact_sales s
JOIN dim_customer c ON s.cst_id = c.cst_id
JOIN dim_date d ON s.sls_date_id = d.date_key
GROUP BY d.year, c.gender, c.marital_status
