SELECT 'dim_customer' AS table_name, 'fits:crm_cst_key' AS check_name, CAST(count(*) FILTER (WHERE length(crm_cst_key) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(crm_cst_key) > 255) = 0 AS passed FROM dim_customer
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
SELECT 'fact_sales' AS table_name, 'fits:sls_ord_id' AS check_name, CAST(count(*) FILTER (WHERE length(sls_ord_id) > 255) AS BIGINT) AS violations, count(*) FILTER (WHERE length(sls_ord_id) > 255) = 0 AS passed FROM fact_sales
