SELECT d.year, d.is_weekend,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(s.sls_price) AS BIGINT) AS total_revenue
FROM fact_sales s
JOIN dim_date d ON s.sls_date_id = d.date_key
GROUP BY d.year, d.is_weekend
