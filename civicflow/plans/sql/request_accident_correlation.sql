-- Correlation of daily requests per topic with accidents some days later, from complete daily series.
WITH r AS (SELECT topic, CAST(case_created_date AS DATE) AS day FROM service_requests WHERE case_created_date IS NOT NULL),
a AS (SELECT CAST(reported_date AS DATE) AS day FROM traffic_accidents WHERE reported_date IS NOT NULL),
p AS (SELECT greatest((SELECT min(day) FROM r), (SELECT min(day) FROM a)) AS low,
             least((SELECT max(day) FROM r), (SELECT max(day) FROM a)) AS high),
d AS (SELECT CAST(unnest(generate_series(low, high, INTERVAL 1 DAY)) AS DATE) AS day FROM p),
t AS (SELECT DISTINCT topic FROM r JOIN d USING (day)),
x AS (SELECT t.topic, d.day, count(r.day) AS n FROM t CROSS JOIN d
      LEFT JOIN r ON r.day = d.day AND r.topic IS NOT DISTINCT FROM t.topic GROUP BY t.topic, d.day),
y AS (SELECT d.day, count(a.day) AS n FROM d LEFT JOIN a ON a.day = d.day GROUP BY d.day),
l AS (SELECT unnest(generate_series(-7, 7)) AS lag)
SELECT x.topic, CAST(l.lag AS INTEGER) AS lag_days, count(*) AS days,
       CASE WHEN count(*) >= 2 AND min(x.n) < max(x.n) AND min(y.n) < max(y.n) THEN corr(x.n, y.n) END AS correlation
FROM x CROSS JOIN l JOIN y ON y.day = x.day + CAST(l.lag AS INTEGER)
GROUP BY x.topic, l.lag
