SELECT cur.year, cur.country, cur.total_revenue, prev.total_revenue AS prev_revenue,
       CASE WHEN prev.total_revenue <> 0
            THEN CAST(cur.total_revenue - prev.total_revenue AS DOUBLE) / prev.total_revenue END AS growth
FROM region_rows cur
LEFT JOIN region_rows prev ON prev.country IS NOT DISTINCT FROM cur.country AND prev.year = cur.year - 1
