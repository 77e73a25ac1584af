SELECT p.prd_id, p.prd_key,
       CASE WHEN NOT EXISTS (SELECT 1 FROM erp_categories c
                             WHERE replace(c.ID, '_', '-') = CASE WHEN length(p.prd_key) >= 5 THEN substr(p.prd_key, 1, 5) ELSE '' END)
                 THEN 'no_category'
            WHEN NOT EXISTS (SELECT 1 FROM erp_categories c
                             WHERE replace(c.ID, '_', '-') = CASE WHEN length(p.prd_key) >= 5 THEN substr(p.prd_key, 1, 5) ELSE '' END
                               AND c.CAT IS NOT NULL)
                 THEN 'no_category_name'
            WHEN p.prd_cost IS NULL THEN 'no_cost'
            WHEN CASE WHEN regexp_full_match(p.prd_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(p.prd_id) AS INTEGER) END
                 IN (SELECT prd_id FROM dim_product WHERE prd_id IS NOT NULL) THEN 'kept'
            ELSE 'superseded' END AS reason
FROM crm_products p
