SELECT d.year, p.maintenance,
       CAST(sum(s.sls_price) AS BIGINT) AS total_revenue,
       CAST(count(DISTINCT s.prd_id) AS BIGINT) AS products
FROM fact_sales s
JOIN dim_product p ON s.prd_id = p.prd_id
JOIN dim_date d ON s.sls_date_id = d.date_key
GROUP BY d.year, p.maintenance
