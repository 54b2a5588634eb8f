-- Requests open at the end of each day per agency, by looking at every request on every day.
WITH r AS (
  SELECT agency, CAST(case_created_dttm AS DATE) AS c, CAST(case_closed_dttm AS DATE) AS e
  FROM service_requests WHERE case_created_dttm IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(c), greatest(max(c), max(e)), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
a AS (SELECT DISTINCT agency FROM r),
g AS (SELECT agency, c, e, count(*) AS n FROM r GROUP BY ALL)
SELECT a.agency, d.day, CAST(coalesce(sum(n), 0) AS BIGINT) AS open_requests, sum(n * (d.day - g.c)) / sum(n) AS mean_age_days
FROM a CROSS JOIN d
LEFT JOIN g ON g.agency IS NOT DISTINCT FROM a.agency AND g.c <= d.day AND (g.e IS NULL OR g.e > d.day)
GROUP BY a.agency, d.day
