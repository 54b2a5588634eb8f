-- Requests per neighbourhood and case status as written.
SELECT neighborhood, case_status, CAST(count(*) AS BIGINT) AS requests
FROM service_requests
GROUP BY neighborhood, case_status
