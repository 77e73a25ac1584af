SELECT table_name, 'primary_key' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations,
       coalesce(sum(n), 0) = 0 AS passed
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS n FROM dim_customer GROUP BY cst_id
        HAVING cst_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'dim_customer', 0
    UNION ALL
    SELECT 'dim_product', count(*) FROM dim_product GROUP BY prd_id HAVING prd_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'dim_product', 0
    UNION ALL
    SELECT 'dim_date', count(*) FROM dim_date GROUP BY date_key HAVING date_key IS NULL OR count(*) > 1
    UNION ALL SELECT 'dim_date', 0
    UNION ALL
    SELECT 'fact_sales', count(*) FROM fact_sales GROUP BY sls_ord_id
        HAVING sls_ord_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'fact_sales', 0
) GROUP BY table_name
