-- Closing-time trend per topic and year of creation.
SELECT topic, CAST(year(case_created_dttm) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS closed_requests,
       avg(date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE))) AS average_response_time,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) < 0) AS BIGINT) AS negative_durations
FROM service_requests
WHERE case_created_dttm IS NOT NULL AND case_closed_dttm IS NOT NULL
GROUP BY topic, year(case_created_dttm)
