SELECT d.year, p.cat_name, p.subcat_name,
       CAST(sum(s.sls_price) AS BIGINT) AS total_revenue,
       CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity,
       CAST(count(*) AS BIGINT) AS orders
FROM fact_sales s
JOIN dim_product p ON s.prd_id = p.prd_id
JOIN dim_date d ON s.sls_date_id = d.date_key
GROUP BY d.year, p.cat_name, p.subcat_name
