SELECT prd_id, prd_nm,
       regexp_replace(prd_nm,
           '-\s*([A-Za-z]+)\s*-\s*(\d+|[A-Z]{1,3})$|-\s*([A-Za-z]+)\s*$|-\s*(\d+|[A-Z]{1,3})\s*$', '') AS prd_name,
       CASE WHEN nullif(regexp_extract(prd_nm, '-\s*(\d+|[A-Z]{1,3})\s*$', 1), '') =
                 coalesce(nullif(regexp_extract(prd_nm, '-\s*([A-Za-z]+)\s*-\s*(\d+|[A-Z]{1,3})$', 1), ''),
                          nullif(regexp_extract(prd_nm, '-\s*([A-Za-z]+)\s*$', 1), ''))
            THEN NULL
            ELSE coalesce(nullif(regexp_extract(prd_nm, '-\s*([A-Za-z]+)\s*-\s*(\d+|[A-Z]{1,3})$', 1), ''),
                          nullif(regexp_extract(prd_nm, '-\s*([A-Za-z]+)\s*$', 1), '')) END AS color,
       nullif(regexp_extract(prd_nm, '-\s*(\d+|[A-Z]{1,3})\s*$', 1), '') AS size
FROM crm_products
