-- Every written neighbourhood spelling on both sides with its name key and row count.
WITH s AS (
  SELECT 'service_requests' AS source, neighborhood AS spelling, count(*) AS rows
  FROM service_requests WHERE neighborhood IS NOT NULL GROUP BY neighborhood
  UNION ALL
  SELECT 'traffic_accidents', neighborhood_id, count(*)
  FROM traffic_accidents WHERE neighborhood_id IS NOT NULL GROUP BY neighborhood_id),
k AS (SELECT lower(replace(replace(spelling, ' ', ''), '-', '')) AS name_key, source, spelling, rows FROM s),
n AS (SELECT name_key, count(DISTINCT spelling) AS spellings_in_key FROM k GROUP BY name_key)
SELECT k.name_key, k.source, k.spelling, CAST(k.rows AS BIGINT) AS rows,
       CAST(n.spellings_in_key AS BIGINT) AS spellings_in_key
FROM k JOIN n ON k.name_key = n.name_key
