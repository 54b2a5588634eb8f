-- Accident and request neighbourhood names paired by equal name key.
WITH a AS (SELECT neighborhood_id, CAST(count(*) AS BIGINT) AS accident_rows FROM traffic_accidents GROUP BY 1),
     r AS (SELECT neighborhood, CAST(count(*) AS BIGINT) AS request_rows FROM service_requests GROUP BY 1)
SELECT lower(replace(replace(a.neighborhood_id, ' ', ''), '-', '')) AS name_key, a.neighborhood_id, a.accident_rows, r.neighborhood, r.request_rows
FROM a JOIN r ON lower(replace(replace(a.neighborhood_id, ' ', ''), '-', '')) = lower(replace(replace(r.neighborhood, ' ', ''), '-', ''))
