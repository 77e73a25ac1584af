SELECT 'dim_customer' AS table_name, 'not_empty' AS check_name,
       CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, count(*) > 0 AS passed
FROM dim_customer
UNION ALL
SELECT 'dim_product', 'not_empty', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT), count(*) > 0
FROM dim_product
UNION ALL
SELECT 'dim_date', 'not_empty', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT), count(*) > 0
FROM dim_date
UNION ALL
SELECT 'fact_sales', 'not_empty', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT), count(*) > 0
FROM fact_sales
