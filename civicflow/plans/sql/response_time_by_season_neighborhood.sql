-- Mean calendar days to close per neighbourhood and season of the creation date column.
SELECT avg(d) AS average_response_time, season, neighborhood
FROM (SELECT neighborhood, CASE WHEN strftime(CAST(case_created_date AS DATE), '%m-%d') BETWEEN '03-20' AND '06-20' THEN 'spring'
          WHEN strftime(CAST(case_created_date AS DATE), '%m-%d') BETWEEN '06-21' AND '09-21' THEN 'summer'
          WHEN strftime(CAST(case_created_date AS DATE), '%m-%d') BETWEEN '09-22' AND '12-20' THEN 'fall'
          ELSE 'winter' END AS season,
             date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) AS d
      FROM service_requests) t
WHERE d IS NOT NULL
GROUP BY season, neighborhood
ORDER BY neighborhood NULLS FIRST, season
