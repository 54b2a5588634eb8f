-- Product-limit estimate of the share of requests still open, per agency.
WITH r AS (
  SELECT agency, CAST(case_created_dttm AS DATE) AS c, CAST(case_closed_dttm AS DATE) AS e
  FROM service_requests WHERE case_created_dttm IS NOT NULL
    AND (case_closed_dttm IS NULL OR CAST(case_closed_dttm AS DATE) >= CAST(case_created_dttm AS DATE))),
l AS (SELECT greatest(max(c), max(e)) AS last FROM r),
d AS (SELECT agency, coalesce(e, last) - c AS days, e IS NOT NULL AS closed FROM r, l),
s AS (SELECT agency, days, count(*) AS closed FROM d WHERE closed GROUP BY agency, days),
k AS (
  SELECT s.agency, s.days, s.closed,
         (SELECT count(*) FROM d WHERE d.agency IS NOT DISTINCT FROM s.agency AND d.days >= s.days) AS at_risk
  FROM s)
SELECT agency, CAST(days AS INTEGER) AS days, at_risk, closed,
       (SELECT product(1 - x.closed / x.at_risk) FROM k x
        WHERE x.agency IS NOT DISTINCT FROM k.agency AND x.days <= k.days) AS share_open
FROM k
