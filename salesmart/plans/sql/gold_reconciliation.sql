SELECT report_name, CAST(report_revenue AS BIGINT) AS report_revenue, CAST(expected AS BIGINT) AS expected,
       report_revenue = expected AS passed
FROM (
    SELECT 'sales_by_region' AS report_name,
           coalesce((SELECT sum(s.sls_price) FROM fact_sales s JOIN dim_customer c ON s.cst_id = c.cst_id
                     JOIN dim_date d ON s.sls_date_id = d.date_key), 0) AS report_revenue,
           coalesce((SELECT sum(sls_price) FROM fact_sales WHERE sls_date_id IS NOT NULL), 0) AS expected
    UNION ALL
    SELECT 'revenue_by_month_year',
           coalesce((SELECT sum(s.sls_price) FROM fact_sales s JOIN dim_product p ON s.prd_id = p.prd_id
                     JOIN dim_date d ON s.sls_date_id = d.date_key), 0),
           coalesce((SELECT sum(sls_price) FROM fact_sales WHERE sls_date_id IS NOT NULL), 0)
    UNION ALL
    SELECT 'customer_segmentation_age',
           coalesce((SELECT sum(s.sls_price) FROM fact_sales s JOIN dim_customer c ON s.cst_id = c.cst_id
                     JOIN dim_date d ON s.sls_date_id = d.date_key), 0),
           coalesce((SELECT sum(sls_price) FROM fact_sales WHERE sls_date_id IS NOT NULL), 0)
    UNION ALL
    SELECT 'product_sales_ranking',
           coalesce((SELECT sum(s.sls_price) FROM fact_sales s JOIN dim_product p ON s.prd_id = p.prd_id
                     JOIN dim_date d ON s.sls_date_id = d.date_key), 0),
           coalesce((SELECT sum(sls_price) FROM fact_sales WHERE sls_date_id IS NOT NULL), 0)
    UNION ALL
    SELECT 'potential_customer',
           coalesce((SELECT sum(s.sls_price) FROM fact_sales s JOIN dim_customer c ON s.cst_id = c.cst_id), 0),
           coalesce((SELECT sum(sls_price) FROM fact_sales), 0)
)
