-- Requests with a duration.
SELECT case_summary, case_created_dttm, neighborhood, CAST(date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) AS INTEGER) AS date_diff FROM service_requests
WHERE case_created_dttm IS NOT NULL AND case_closed_dttm IS NOT NULL
