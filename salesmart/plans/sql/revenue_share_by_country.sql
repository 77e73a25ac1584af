SELECT year, country, total_revenue,
       CASE WHEN sum(coalesce(total_revenue, 0)) OVER (PARTITION BY year) <> 0
            THEN CAST(total_revenue AS DOUBLE) / sum(coalesce(total_revenue, 0)) OVER (PARTITION BY year) END AS share
FROM region_rows
