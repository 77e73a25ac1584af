SELECT p.color, p.size,
       CAST(sum(s.sls_price) AS BIGINT) AS total_revenue,
       CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT s.prd_id) AS BIGINT) AS products
FROM fact_sales s
JOIN dim_product p ON s.prd_id = p.prd_id
GROUP BY p.color, p.size
