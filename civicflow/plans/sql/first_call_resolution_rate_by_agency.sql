-- Share of Yes among Yes/No first-call answers per agency.
SELECT agency, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE first_call_resolution IN ('Yes', 'No')) AS BIGINT) AS answered,
       CAST(count(*) FILTER (WHERE first_call_resolution = 'Yes') AS BIGINT) AS resolved,
       CASE WHEN count(*) FILTER (WHERE first_call_resolution IN ('Yes', 'No')) > 0
            THEN count(*) FILTER (WHERE first_call_resolution = 'Yes')
                 / count(*) FILTER (WHERE first_call_resolution IN ('Yes', 'No')) END AS resolution_rate
FROM service_requests
GROUP BY agency
