-- Mean calendar days from creation to closing per season of the creation time.
SELECT avg(d) AS average_response_time, season
FROM (SELECT CASE WHEN strftime(CAST(case_created_dttm AS DATE), '%m-%d') BETWEEN '03-20' AND '06-20' THEN 'spring'
          WHEN strftime(CAST(case_created_dttm AS DATE), '%m-%d') BETWEEN '06-21' AND '09-21' THEN 'summer'
          WHEN strftime(CAST(case_created_dttm AS DATE), '%m-%d') BETWEEN '09-22' AND '12-20' THEN 'fall'
          ELSE 'winter' END AS season,
             date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) AS d
      FROM service_requests) t
WHERE d IS NOT NULL
GROUP BY season
ORDER BY season
