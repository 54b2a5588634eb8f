-- The two month-day rankings joined on position.
WITH acc AS (
  SELECT md, CAST(count(md) AS BIGINT) AS n
  FROM (SELECT strftime(CAST(reported_date AS DATE), '%m-%d') AS md FROM traffic_accidents) t
  GROUP BY md),
req AS (
  SELECT md, CAST(count(md) AS BIGINT) AS n
  FROM (SELECT strftime(CAST(case_created_date AS DATE), '%m-%d') AS md FROM service_requests) t
  GROUP BY md),
acc_r AS (SELECT md, n, row_number() OVER (ORDER BY n DESC, md ASC NULLS LAST) AS r FROM acc),
req_r AS (SELECT md, n, row_number() OVER (ORDER BY n DESC, md ASC NULLS LAST) AS r FROM req)
SELECT CAST(a.r AS INTEGER) AS rank, a.md AS traffic_accident_date, a.n AS num_traffic_accidents,
       q.md AS service_request_date, q.n AS num_service_requests
FROM acc_r a JOIN req_r q ON a.r = q.r
