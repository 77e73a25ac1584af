SELECT CNTRY AS raw_country,
       CASE WHEN CNTRY IS NULL THEN 'China' WHEN CNTRY = 'US' THEN 'China' WHEN CNTRY = 'DE' THEN 'Vietnam'
            WHEN CNTRY = 'USA' THEN 'United States' ELSE CNTRY END AS country,
       CAST(count(*) AS BIGINT) AS rows
FROM erp_locations
GROUP BY CNTRY
