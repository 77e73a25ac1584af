SELECT * FROM (SELECT 'dim_customer' AS table_name, 'not_null:cst_id' AS check_name,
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
       count(*) FILTER (WHERE sls_ord_id IS NULL) = 0 FROM fact_sales)
UNION ALL
SELECT * FROM (SELECT 'dim_customer' AS table_name, 'not_empty' AS check_name,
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
FROM fact_sales)
UNION ALL
SELECT 'dim_date' AS table_name, 'calendar' AS check_name, CAST(abs(count(*) - 2922) AS BIGINT) AS violations, count(*) = 2922 AS passed FROM dim_date
UNION ALL
SELECT * FROM (SELECT table_name, 'primary_key' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations,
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
) GROUP BY table_name)
UNION ALL
SELECT * FROM (SELECT 'fact_sales' AS table_name, 'foreign_key:prd_id' AS check_name,
       CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed
FROM fact_sales s WHERE s.prd_id IS NOT NULL AND s.prd_id NOT IN (SELECT prd_id FROM dim_product WHERE prd_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'foreign_key:cst_id', CAST(count(*) AS BIGINT), count(*) = 0
FROM fact_sales s WHERE s.cst_id IS NOT NULL AND s.cst_id NOT IN (SELECT cst_id FROM dim_customer WHERE cst_id IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'foreign_key:sls_date_id', CAST(count(*) AS BIGINT), count(*) = 0
FROM fact_sales s WHERE s.sls_date_id IS NOT NULL AND s.sls_date_id NOT IN (SELECT date_key FROM dim_date))
UNION ALL
SELECT * FROM (SELECT 'dim_customer' AS table_name, 'fits:crm_cst_key' AS check_name, CAST(count(*) FILTER (WHERE length(crm_cst_key) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(crm_cst_key) > 255) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'fits:erp_cst_key' AS check_name, CAST(count(*) FILTER (WHERE length(erp_cst_key) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(erp_cst_key) > 255) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'fits:full_name' AS check_name, CAST(count(*) FILTER (WHERE length(full_name) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(full_name) > 255) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'fits:first_name' AS check_name, CAST(count(*) FILTER (WHERE length(first_name) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(first_name) > 255) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'fits:last_name' AS check_name, CAST(count(*) FILTER (WHERE length(last_name) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(last_name) > 255) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'fits:marital_status' AS check_name, CAST(count(*) FILTER (WHERE length(marital_status) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(marital_status) > 255) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'fits:gender' AS check_name, CAST(count(*) FILTER (WHERE length(gender) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(gender) > 255) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'fits:country' AS check_name, CAST(count(*) FILTER (WHERE length(country) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(country) > 255) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'fits:cst_data_source' AS check_name, CAST(count(*) FILTER (WHERE length(cst_data_source) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(cst_data_source) > 255) = 0 AS passed FROM dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:cat_id' AS check_name, CAST(count(*) FILTER (WHERE length(cat_id) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(cat_id) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:cat_name' AS check_name, CAST(count(*) FILTER (WHERE length(cat_name) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(cat_name) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:subcat_name' AS check_name, CAST(count(*) FILTER (WHERE length(subcat_name) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(subcat_name) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:prd_key' AS check_name, CAST(count(*) FILTER (WHERE length(prd_key) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(prd_key) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:prd_name' AS check_name, CAST(count(*) FILTER (WHERE length(prd_name) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(prd_name) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:color' AS check_name, CAST(count(*) FILTER (WHERE length(color) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(color) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:size' AS check_name, CAST(count(*) FILTER (WHERE length(size) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(size) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:prd_line' AS check_name, CAST(count(*) FILTER (WHERE length(prd_line) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(prd_line) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:maintenance' AS check_name, CAST(count(*) FILTER (WHERE length(maintenance) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(maintenance) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'fits:prd_data_source' AS check_name, CAST(count(*) FILTER (WHERE length(prd_data_source) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(prd_data_source) > 255) = 0 AS passed FROM dim_product
UNION ALL
SELECT 'dim_date' AS table_name, 'fits:weekday_name' AS check_name, CAST(count(*) FILTER (WHERE length(weekday_name) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(weekday_name) > 255) = 0 AS passed FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'fits:month_year' AS check_name, CAST(count(*) FILTER (WHERE length(month_year) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(month_year) > 255) = 0 AS passed FROM dim_date
UNION ALL
SELECT 'fact_sales' AS table_name, 'fits:sls_ord_id' AS check_name, CAST(count(*) FILTER (WHERE length(sls_ord_id) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(sls_ord_id) > 255) = 0 AS passed FROM fact_sales)
