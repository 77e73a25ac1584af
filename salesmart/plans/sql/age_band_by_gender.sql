SELECT CASE WHEN age < 18 THEN 'Under 18'
            WHEN age BETWEEN 18 AND 25 THEN '18-25'
            WHEN age BETWEEN 26 AND 40 THEN '26-40'
            WHEN age BETWEEN 41 AND 50 THEN '41-50'
            ELSE 'Over 51' END AS age_group,
       gender,
       CAST(count(*) AS BIGINT) AS customers
FROM dim_customer
GROUP BY 1, gender
