SELECT d.year, d.quarter, c.country,
       CAST(sum(s.sls_price) AS BIGINT) AS total_revenue,
       CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity
FROM fact_sales s
JOIN dim_customer c ON s.cst_id = c.cst_id
JOIN dim_date d ON s.sls_date_id = d.date_key
GROUP BY d.year, d.quarter, c.country
