SELECT s.prd_id, c.country,
       CAST(count(DISTINCT s.cst_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity
FROM fact_sales s
JOIN dim_customer c ON s.cst_id = c.cst_id
GROUP BY s.prd_id, c.country
