-- Total and number of durations per neighbourhood.
SELECT neighborhood, CAST(sum(CAST(date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) AS INTEGER)) AS BIGINT) AS date_sum, CAST(count(*) AS BIGINT) AS date_count
FROM service_requests WHERE case_created_dttm IS NOT NULL AND case_closed_dttm IS NOT NULL
GROUP BY neighborhood
