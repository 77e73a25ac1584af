SELECT feed, key_value, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT r) AS BIGINT) AS distinct_rows
FROM (
    SELECT 'crm_customers' AS feed, cst_id AS key_value, crm_customers AS r FROM crm_customers WHERE cst_id IS NOT NULL
    UNION ALL
    SELECT 'erp_customers' AS feed, CID AS key_value, erp_customers AS r FROM erp_customers WHERE CID IS NOT NULL
    UNION ALL
    SELECT 'erp_locations' AS feed, CID AS key_value, erp_locations AS r FROM erp_locations WHERE CID IS NOT NULL
    UNION ALL
    SELECT 'crm_products' AS feed, prd_key AS key_value, crm_products AS r FROM crm_products WHERE prd_key IS NOT NULL
    UNION ALL
    SELECT 'erp_categories' AS feed, ID AS key_value, erp_categories AS r FROM erp_categories WHERE ID IS NOT NULL
    UNION ALL
    SELECT 'crm_sales', sls_ord_num || '|' || sls_prd_key, crm_sales FROM crm_sales
        WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
) GROUP BY feed, key_value
HAVING count(*) > 1
