SELECT 'dim_customer' AS table_name, 'not_null:cst_id' AS check_name,
       CAST(count(*) FILTER (WHERE cst_id IS NULL) AS BIGINT) AS violations,
       count(*) FILTER (WHERE cst_id IS NULL) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_product', 'not_null:prd_id', CAST(count(*) FILTER (WHERE prd_id IS NULL) AS BIGINT),
       count(*) FILTER (WHERE prd_id IS NULL) = 0 FROM dim_product
UNION ALL
SELECT 'dim_date', 'not_null:date_key', CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT),
       count(*) FILTER (WHERE date_key IS NULL) = 0 FROM dim_date
UNION ALL
SELECT 'fact_sales', 'not_null:sls_ord_id', CAST(count(*) FILTER (WHERE sls_ord_id IS NULL) AS BIGINT),
       count(*) FILTER (WHERE sls_ord_id IS NULL) = 0 FROM fact_sales
