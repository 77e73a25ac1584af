SELECT reason, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS orders
FROM (
    SELECT sls_ord_num,
           CASE WHEN base_reason IS NOT NULL THEN base_reason
                WHEN row_number() OVER (PARTITION BY sls_ord_num, base_reason IS NULL) = 1 THEN 'kept'
                ELSE 'collapsed' END AS reason
    FROM (
        SELECT s.sls_ord_num,
               CASE WHEN s.sls_ord_num IS NULL THEN 'no_order_number'
                    WHEN s.sls_cust_id IS NULL
                         OR s.sls_cust_id NOT IN (SELECT CAST(cst_id AS VARCHAR) FROM dim_customer WHERE cst_id IS NOT NULL)
                         THEN 'unknown_customer'
                    WHEN s.sls_prd_key IS NULL
                         OR s.sls_prd_key NOT IN (SELECT prd_key FROM dim_product) THEN 'unknown_product'
               END AS base_reason
        FROM crm_sales s
    )
) GROUP BY reason
