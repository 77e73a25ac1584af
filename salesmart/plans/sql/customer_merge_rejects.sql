SELECT reason, CAST(count(*) AS BIGINT) AS rows
FROM (
    SELECT
        CASE WHEN NOT EXISTS (SELECT 1 FROM erp e WHERE e.cst_key = c.cst_key) THEN 'no_erp_customer'
             WHEN NOT EXISTS (SELECT 1 FROM loc l WHERE l.cst_key = c.cst_key) THEN 'no_erp_location'
             WHEN NOT starts_with(c.cst_key, 'AW000') THEN 'key_prefix'
             WHEN c.first_name IS NULL OR c.last_name IS NULL THEN 'missing_name'
             WHEN row_number() OVER (PARTITION BY c.cst_id_text,
                   (EXISTS (SELECT 1 FROM erp e WHERE e.cst_key = c.cst_key)
                    AND EXISTS (SELECT 1 FROM loc l WHERE l.cst_key = c.cst_key)
                    AND starts_with(c.cst_key, 'AW000')
                    AND c.first_name IS NOT NULL AND c.last_name IS NOT NULL)) = 1 THEN 'kept'
             ELSE 'superseded' END AS reason
    FROM crm c
) GROUP BY reason
