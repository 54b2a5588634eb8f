-- Accident and request volume per calendar month-day, paired by date.
WITH a AS (SELECT strftime(CAST(reported_date AS DATE), '%m-%d') AS md, count(*) AS n
           FROM traffic_accidents WHERE reported_date IS NOT NULL GROUP BY 1),
     r AS (SELECT strftime(CAST(case_created_date AS DATE), '%m-%d') AS md, count(*) AS n
           FROM service_requests WHERE case_created_date IS NOT NULL GROUP BY 1)
SELECT coalesce(a.md, r.md) AS month_day, CAST(coalesce(a.n, 0) AS BIGINT) AS num_traffic_accidents,
       CAST(coalesce(r.n, 0) AS BIGINT) AS num_service_requests
FROM a FULL OUTER JOIN r ON a.md = r.md
ORDER BY month_day
