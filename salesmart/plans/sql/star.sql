-- The silver star written as DuckDB common table expressions over the six raw
-- feeds (registered as views under their own names). Survivors are picked by
-- ranking every pairing, the plain way, so the Spark plans can be checked
-- against it. Follow with a final SELECT over dim_customer, dim_product,
-- dim_date and fact_sales.
crm AS (
    SELECT
        cst_id AS cst_id_text,
        cst_key,
        cst_firstname AS first_name,
        trim(cst_lastname) AS last_name,
        CASE WHEN cst_marital_status IS NULL THEN NULL
             WHEN cst_marital_status = 'M' THEN 'Married'
             WHEN cst_marital_status = 'S' THEN 'Single'
             ELSE cst_marital_status END AS marital_status,
        CASE WHEN cst_gndr IS NULL THEN 'LBGT'
             WHEN cst_gndr = 'M' THEN 'Male'
             WHEN cst_gndr = 'F' THEN 'Female'
             ELSE cst_gndr END AS gender,
        CASE WHEN regexp_full_match(trim(cst_create_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(trim(cst_create_date), '%m/%d/%Y')::DATE END AS create_date
    FROM crm_customers
),
erp AS (
    SELECT
        CASE WHEN starts_with(CID, 'NAS') THEN substr(CID, 4) ELSE CID END AS cst_key,
        CID AS erp_cst_key,
        CASE WHEN regexp_full_match(trim(BDATE), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(trim(BDATE), '%m/%d/%Y')::DATE END AS cst_birthday
    FROM erp_customers
),
loc AS (
    SELECT
        regexp_replace(CID, '^([A-Z]+)-', '\1') AS cst_key,
        CASE WHEN CNTRY IS NULL THEN 'China'
             WHEN CNTRY = 'US' THEN 'China'
             WHEN CNTRY = 'DE' THEN 'Vietnam'
             WHEN CNTRY = 'USA' THEN 'United States'
             ELSE CNTRY END AS country
    FROM erp_locations
),
customer_pairs AS (
    SELECT
        c.cst_id_text,
        CASE WHEN regexp_full_match(c.cst_id_text, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(c.cst_id_text) AS INTEGER) END AS cst_id,
        c.cst_key AS crm_cst_key,
        e.erp_cst_key,
        c.first_name || ' ' || c.last_name AS full_name,
        c.first_name,
        c.last_name,
        c.marital_status,
        c.gender,
        e.cst_birthday,
        CAST(floor(datediff('day', e.cst_birthday, DATE '2025-01-01') / 365) AS INTEGER) AS age,
        l.country,
        c.create_date,
        'CRM+ERP' AS cst_data_source
    FROM crm c
    JOIN erp e ON c.cst_key = e.cst_key
    JOIN loc l ON c.cst_key = l.cst_key
    WHERE starts_with(c.cst_key, 'AW000')
      AND c.first_name IS NOT NULL
      AND c.last_name IS NOT NULL
),
dim_customer AS (
    SELECT cst_id, crm_cst_key, erp_cst_key, full_name, first_name, last_name, marital_status,
           gender, cst_birthday, age, country, create_date, cst_data_source
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id_text
            ORDER BY create_date DESC NULLS LAST, cst_id NULLS LAST, crm_cst_key NULLS LAST,
                     erp_cst_key NULLS LAST, full_name NULLS LAST, first_name NULLS LAST,
                     last_name NULLS LAST, marital_status NULLS LAST, gender NULLS LAST,
                     cst_birthday NULLS LAST, age NULLS LAST, country NULLS LAST,
                     create_date NULLS LAST) AS rn
        FROM customer_pairs
    ) WHERE rn = 1
),
cats AS (
    SELECT replace(ID, '_', '-') AS cat_id, CAT AS cat_name, SUBCAT AS subcat_name,
           MAINTENANCE AS maintenance
    FROM erp_categories
    WHERE CAT IS NOT NULL
),
product_pairs AS (
    SELECT
        CASE WHEN regexp_full_match(p.prd_id, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(p.prd_id) AS INTEGER) END AS prd_id,
        c.cat_id,
        c.cat_name,
        c.subcat_name,
        CASE WHEN starts_with(p.prd_key, c.cat_id || '-') THEN substr(p.prd_key, length(c.cat_id) + 2)
             ELSE p.prd_key END AS prd_key,
        regexp_replace(p.prd_nm,
            '-\s*([A-Za-z]+)\s*-\s*(\d+|[A-Z]{1,3})$|-\s*([A-Za-z]+)\s*$|-\s*(\d+|[A-Z]{1,3})\s*$', '') AS prd_name,
        CASE WHEN nullif(regexp_extract(p.prd_nm, '-\s*(\d+|[A-Z]{1,3})\s*$', 1), '') =
                  coalesce(nullif(regexp_extract(p.prd_nm, '-\s*([A-Za-z]+)\s*-\s*(\d+|[A-Z]{1,3})$', 1), ''),
                           nullif(regexp_extract(p.prd_nm, '-\s*([A-Za-z]+)\s*$', 1), ''))
             THEN NULL
             ELSE coalesce(nullif(regexp_extract(p.prd_nm, '-\s*([A-Za-z]+)\s*-\s*(\d+|[A-Z]{1,3})$', 1), ''),
                           nullif(regexp_extract(p.prd_nm, '-\s*([A-Za-z]+)\s*$', 1), '')) END AS color,
        nullif(regexp_extract(p.prd_nm, '-\s*(\d+|[A-Z]{1,3})\s*$', 1), '') AS size,
        CASE WHEN regexp_full_match(p.prd_cost, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(p.prd_cost) AS INTEGER) END AS prd_cost,
        p.prd_line,
        CASE WHEN regexp_full_match(trim(p.prd_start_dt), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(trim(p.prd_start_dt), '%m/%d/%Y')::DATE END AS prd_start_dt,
        c.maintenance,
        'CRM+ERP' AS prd_data_source
    FROM crm_products p
    JOIN cats c
      ON (CASE WHEN length(p.prd_key) >= 5 THEN substr(p.prd_key, 1, 5) ELSE '' END) = c.cat_id
    WHERE p.prd_cost IS NOT NULL
),
dim_product AS (
    SELECT prd_id, cat_id, cat_name, subcat_name, prd_key, prd_name, color, size, prd_cost,
           prd_line, prd_start_dt, maintenance, prd_data_source
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY prd_key
            ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, cat_id NULLS LAST,
                     cat_name NULLS LAST, subcat_name NULLS LAST, prd_name NULLS LAST,
                     color NULLS LAST, size NULLS LAST, prd_cost NULLS LAST, prd_line NULLS LAST,
                     maintenance NULLS LAST) AS rn
        FROM product_pairs
    ) WHERE rn = 1
),
dim_date AS (
    SELECT
        CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
        CAST(d AS DATE) AS full_date,
        CAST(day(d) AS INTEGER) AS day,
        CAST(month(d) AS INTEGER) AS month,
        CAST(year(d) AS INTEGER) AS year,
        strftime(d, '%A') AS weekday_name,
        CAST(dayofweek(d) + 1 AS INTEGER) AS weekday_number,
        CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(month(d) AS VARCHAR) || '-' || CAST(year(d) AS VARCHAR) AS month_year,
        dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT CAST(range AS DATE) AS d
          FROM range(DATE '2017-01-01', DATE '2025-01-01', INTERVAL 1 DAY))
),
sales_lines AS (
    SELECT
        s.sls_ord_num,
        p.prd_id,
        CAST(s.sls_cust_id AS INTEGER) AS cst_id,
        CASE WHEN regexp_full_match(s.sls_quantity, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(s.sls_quantity) AS INTEGER) END AS sls_quantity,
        p.prd_cost,
        p.prd_start_dt
    FROM crm_sales s
    JOIN dim_product p ON s.sls_prd_key = p.prd_key
    WHERE s.sls_ord_num IS NOT NULL
      AND s.sls_cust_id IN (SELECT CAST(cst_id AS VARCHAR) FROM dim_customer)
),
fact_sales AS (
    SELECT
        sls_ord_num AS sls_ord_id,
        prd_id,
        cst_id,
        prd_cost AS sls_price,
        sls_quantity,
        CASE WHEN CAST(prd_cost AS BIGINT) * sls_quantity BETWEEN -2147483648 AND 2147483647
             THEN CAST(CAST(prd_cost AS BIGINT) * sls_quantity AS INTEGER) END AS sls_sales,
        CAST(prd_start_dt + 3 AS DATE) AS sls_order_dt,
        CASE WHEN prd_start_dt + 3 BETWEEN DATE '2017-01-01' AND DATE '2024-12-31'
             THEN CAST(strftime(prd_start_dt + 3, '%Y%m%d') AS INTEGER) END AS sls_date_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sls_ord_num
            ORDER BY prd_id NULLS LAST, cst_id NULLS LAST, sls_quantity NULLS LAST) AS rn
        FROM sales_lines
    ) WHERE rn = 1
),
region_rows AS (
    SELECT d.year, c.country, CAST(sum(s.sls_price) AS BIGINT) AS total_revenue
    FROM fact_sales s
    JOIN dim_customer c ON s.cst_id = c.cst_id
    JOIN dim_date d ON s.sls_date_id = d.date_key
    GROUP BY d.year, c.country
)
