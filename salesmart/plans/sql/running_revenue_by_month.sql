SELECT year, month, revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS cumulative_revenue
FROM (
    SELECT d.year, d.month, CAST(sum(s.sls_price) AS BIGINT) AS revenue
    FROM fact_sales s
    JOIN dim_date d ON s.sls_date_id = d.date_key
    GROUP BY d.year, d.month
)
