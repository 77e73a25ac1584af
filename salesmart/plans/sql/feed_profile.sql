SELECT feed, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(value, ' *')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM (
    SELECT 'crm_customers' AS feed, column_name, value
        FROM (FROM crm_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'erp_customers' AS feed, column_name, value
        FROM (FROM erp_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'erp_locations' AS feed, column_name, value
        FROM (FROM erp_locations UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'crm_products' AS feed, column_name, value
        FROM (FROM crm_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'erp_categories' AS feed, column_name, value
        FROM (FROM erp_categories UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    UNION ALL
    SELECT 'crm_sales' AS feed, column_name, value
        FROM (FROM crm_sales UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
) GROUP BY feed, column_name
