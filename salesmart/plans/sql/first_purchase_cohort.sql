SELECT CAST(year(f.first_dt) AS INTEGER) AS cohort_year, CAST(month(f.first_dt) AS INTEGER) AS cohort_month,
       CAST(year(s.sls_order_dt) AS INTEGER) AS year, CAST(month(s.sls_order_dt) AS INTEGER) AS month,
       CAST((year(s.sls_order_dt) * 12 + month(s.sls_order_dt)) - (year(f.first_dt) * 12 + month(f.first_dt))
            AS INTEGER) AS months_since,
       CAST(count(DISTINCT s.cst_id) AS BIGINT) AS active_customers
FROM fact_sales s
JOIN (SELECT cst_id, min(sls_order_dt) AS first_dt FROM fact_sales
      WHERE sls_date_id IS NOT NULL GROUP BY cst_id) f ON s.cst_id = f.cst_id
WHERE s.sls_date_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
