-- Total, distinct and surplus rows of each stored table.
SELECT 'service_requests' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM service_requests) d) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_requests) d) AS BIGINT) AS surplus_rows
FROM service_requests
UNION ALL
SELECT 'traffic_accidents', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_accidents) d) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_accidents) d) AS BIGINT)
FROM traffic_accidents
