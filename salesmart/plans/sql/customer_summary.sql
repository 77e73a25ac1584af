SELECT c.cst_id, c.full_name, c.country,
       CASE WHEN c.age < 18 THEN 'Under 18'
            WHEN c.age BETWEEN 18 AND 25 THEN '18-25'
            WHEN c.age BETWEEN 26 AND 40 THEN '26-40'
            WHEN c.age BETWEEN 41 AND 50 THEN '41-50'
            ELSE 'Over 51' END AS age_group,
       CAST(count(s.sls_ord_id) AS BIGINT) AS orders,
       CAST(sum(s.sls_price) AS BIGINT) AS total_revenue,
       CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity,
       min(s.sls_order_dt) AS first_order_dt,
       max(s.sls_order_dt) AS last_order_dt
FROM dim_customer c
LEFT JOIN fact_sales s ON s.cst_id = c.cst_id
GROUP BY c.cst_id, c.full_name, c.country, c.age
