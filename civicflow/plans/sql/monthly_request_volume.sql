-- Requests opened and closed per calendar month.
WITH o AS (SELECT strftime(CAST(case_created_dttm AS DATE), '%Y-%m') AS m, count(*) AS n
           FROM service_requests WHERE case_created_dttm IS NOT NULL GROUP BY 1),
     c AS (SELECT strftime(CAST(case_closed_dttm AS DATE), '%Y-%m') AS m, count(*) AS n
           FROM service_requests WHERE case_closed_dttm IS NOT NULL GROUP BY 1)
SELECT coalesce(o.m, c.m) AS month, CAST(coalesce(o.n, 0) AS BIGINT) AS opened,
       CAST(coalesce(c.n, 0) AS BIGINT) AS closed
FROM o FULL OUTER JOIN c ON o.m = c.m
ORDER BY month
