SELECT sls_ord_id, prd_id, cst_id, sls_order_dt,
       CASE WHEN sls_order_dt IS NULL THEN 'no_date'
            WHEN sls_order_dt < DATE '2017-01-01' THEN 'before_calendar'
            ELSE 'after_calendar' END AS reason
FROM fact_sales
WHERE sls_date_id IS NULL
