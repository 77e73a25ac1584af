SELECT 'fact_sales' AS table_name, 'foreign_key:prd_id' AS check_name,
       CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed
FROM fact_sales s WHERE s.prd_id IS NOT NULL AND s.prd_id NOT IN (SELECT prd_id FROM dim_product WHERE prd_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'foreign_key:cst_id', CAST(count(*) AS BIGINT), count(*) = 0
FROM fact_sales s WHERE s.cst_id IS NOT NULL AND s.cst_id NOT IN (SELECT cst_id FROM dim_customer WHERE cst_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'foreign_key:sls_date_id', CAST(count(*) AS BIGINT), count(*) = 0
FROM fact_sales s WHERE s.sls_date_id IS NOT NULL AND s.sls_date_id NOT IN (SELECT date_key FROM dim_date)
