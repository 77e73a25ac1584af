SELECT country, cst_id, full_name, total_revenue, country_rank
FROM (
    SELECT country, cst_id, full_name, total_revenue,
           CAST(dense_rank() OVER (PARTITION BY country ORDER BY total_revenue DESC) AS BIGINT) AS country_rank
    FROM (
        SELECT c.country, c.cst_id, c.full_name, CAST(sum(s.sls_price) AS BIGINT) AS total_revenue
        FROM fact_sales s
        JOIN dim_customer c ON s.cst_id = c.cst_id
        GROUP BY c.country, c.cst_id, c.full_name
    ) WHERE total_revenue IS NOT NULL
) WHERE country_rank <= 10
