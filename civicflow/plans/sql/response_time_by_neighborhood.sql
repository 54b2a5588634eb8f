-- Mean calendar days from creation to closing per neighbourhood.
SELECT avg(d) AS average_response_time, neighborhood
FROM (SELECT neighborhood,
             date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) AS d
      FROM service_requests) t
WHERE d IS NOT NULL
GROUP BY neighborhood
ORDER BY neighborhood NULLS FIRST
