-- Closed requests and mean calendar days to close per agency.
SELECT agency, CAST(count(*) AS BIGINT) AS closed_requests, avg(date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE))) AS average_response_time
FROM service_requests
WHERE case_created_dttm IS NOT NULL AND case_closed_dttm IS NOT NULL
GROUP BY agency
