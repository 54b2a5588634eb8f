-- Calendar days from creation to closing per request.
SELECT case_summary, case_created_dttm, case_closed_dttm, CAST(date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) AS INTEGER) AS date_diff FROM service_requests
