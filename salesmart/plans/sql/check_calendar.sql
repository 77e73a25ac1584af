SELECT 'dim_date' AS table_name, 'calendar' AS check_name, CAST(abs(count(*) - 2922) AS BIGINT) AS violations,
       count(*) = 2922 AS passed
FROM dim_date
