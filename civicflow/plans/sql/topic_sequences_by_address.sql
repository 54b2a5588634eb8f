-- Sequences of up to three topics at one address, from all combinations of its requests.
WITH r AS (
  SELECT DISTINCT incident_address_1 AS a, topic AS t, case_created_dttm AS c FROM service_requests
  WHERE topic IS NOT NULL AND incident_address_1 IS NOT NULL AND case_created_dttm IS NOT NULL),
s1 AS (SELECT t AS t1, count(DISTINCT a) AS n FROM r GROUP BY t),
s2 AS (SELECT x.t AS t1, y.t AS t2, count(DISTINCT x.a) AS n FROM r x JOIN r y ON x.a = y.a AND x.c < y.c GROUP BY ALL),
s3 AS (SELECT x.t AS t1, y.t AS t2, z.t AS t3, count(DISTINCT x.a) AS n
       FROM r x JOIN r y ON x.a = y.a AND x.c < y.c JOIN r z ON y.a = z.a AND y.c < z.c GROUP BY ALL)
SELECT t1 AS first_topic, NULL AS second_topic, NULL AS third_topic, n AS addresses, NULL AS follow_share FROM s1 WHERE n >= 2
UNION ALL
SELECT t1, t2, NULL, s2.n, s2.n / s1.n FROM s2 JOIN s1 USING (t1) WHERE s2.n >= 2
UNION ALL
SELECT t1, t2, t3, s3.n, s3.n / s2.n FROM s3 JOIN s2 USING (t1, t2) WHERE s3.n >= 2
