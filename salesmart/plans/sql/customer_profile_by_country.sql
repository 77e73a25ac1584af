SELECT country, gender,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(age) AS BIGINT) AS with_age,
       CAST(avg(age) AS DOUBLE) AS avg_age,
       min(age) AS min_age,
       max(age) AS max_age
FROM dim_customer
GROUP BY country, gender
