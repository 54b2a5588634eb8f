-- Each neighbourhood's busiest month-day on both sides, matched by name key.
WITH acc AS (
  SELECT neighborhood_id AS name, md, CAST(count(md) AS BIGINT) AS n
  FROM (SELECT neighborhood_id, strftime(CAST(reported_date AS DATE), '%m-%d') AS md
        FROM traffic_accidents) t
  GROUP BY neighborhood_id, md),
req AS (
  SELECT neighborhood AS name, md, CAST(count(md) AS BIGINT) AS n
  FROM (SELECT neighborhood, strftime(CAST(case_created_date AS DATE), '%m-%d') AS md
        FROM service_requests) t
  GROUP BY neighborhood, md),
acc_w AS (
  SELECT name, md, n, row_number() OVER (PARTITION BY name ORDER BY n DESC, md ASC NULLS LAST) AS rn
  FROM acc),
req_w AS (
  SELECT name, md, n, row_number() OVER (PARTITION BY name ORDER BY n DESC, md ASC NULLS LAST) AS rn
  FROM req)
SELECT a.n AS num_traffic_accidents, a.md AS traffic_accident_date,
       q.n AS num_service_requests, q.md AS service_request_date, q.name AS neighborhood
FROM acc_w a
JOIN req_w q
  ON lower(replace(replace(a.name, ' ', ''), '-', '')) = lower(replace(replace(q.name, ' ', ''), '-', ''))
WHERE a.rn = 1 AND q.rn = 1
ORDER BY neighborhood NULLS FIRST
