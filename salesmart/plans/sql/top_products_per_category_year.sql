SELECT year, cat_name, prd_id, prd_key, total_revenue, category_rank
FROM (
    SELECT year, cat_name, prd_id, prd_key, total_revenue,
           CAST(dense_rank() OVER (PARTITION BY year, cat_name ORDER BY total_revenue DESC) AS BIGINT)
               AS category_rank
    FROM (
        SELECT d.year, p.cat_name, p.prd_id, p.prd_key, CAST(sum(s.sls_price) AS BIGINT) AS total_revenue
        FROM fact_sales s
        JOIN dim_product p ON s.prd_id = p.prd_id
        JOIN dim_date d ON s.sls_date_id = d.date_key
        GROUP BY d.year, p.cat_name, p.prd_id, p.prd_key
    ) WHERE total_revenue IS NOT NULL
) WHERE category_rank <= 5
