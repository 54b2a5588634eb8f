-- Mean duration per neighbourhood, sorted by neighbourhood with null first.
SELECT avg(CAST(date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) AS INTEGER)) AS average_response_time, neighborhood
FROM service_requests WHERE case_created_dttm IS NOT NULL AND case_closed_dttm IS NOT NULL
GROUP BY neighborhood ORDER BY neighborhood NULLS FIRST
