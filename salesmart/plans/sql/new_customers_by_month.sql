SELECT CAST(year(create_date) AS INTEGER) AS year, CAST(month(create_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS new_customers
FROM dim_customer
GROUP BY 1, 2
