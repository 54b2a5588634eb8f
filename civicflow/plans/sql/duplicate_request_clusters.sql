-- Requests of one topic and address linked by chains of creation gaps of at most 48 hours.
WITH r AS (
  SELECT topic, incident_address_1, case_created_dttm, case_status,
         lag(case_created_dttm) OVER (PARTITION BY topic, incident_address_1
                                      ORDER BY case_created_dttm) AS prev
  FROM service_requests
  WHERE topic IS NOT NULL AND incident_address_1 IS NOT NULL AND case_created_dttm IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR case_created_dttm - prev > INTERVAL 48 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY topic, incident_address_1 ORDER BY case_created_dttm
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cluster
  FROM r)
SELECT topic, incident_address_1, min(case_created_dttm) AS first_created,
       max(case_created_dttm) AS last_created, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE case_status = 'Closed - Duplicate') AS BIGINT) AS closed_as_duplicate
FROM s
GROUP BY topic, incident_address_1, cluster
HAVING count(*) >= 2
