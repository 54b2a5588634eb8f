-- Accidents per hundred requests per neighbourhood name key present on both sides.
WITH r AS (SELECT lower(replace(replace(neighborhood, ' ', ''), '-', '')) AS k, count(*) AS n FROM service_requests
           WHERE neighborhood IS NOT NULL GROUP BY 1),
     a AS (SELECT lower(replace(replace(neighborhood_id, ' ', ''), '-', '')) AS k, count(*) AS n FROM traffic_accidents
           WHERE neighborhood_id IS NOT NULL GROUP BY 1)
SELECT r.k AS name_key, CAST(r.n AS BIGINT) AS requests, CAST(a.n AS BIGINT) AS accidents,
       CAST(100.0 AS DOUBLE) * a.n / r.n AS accidents_per_100_requests
FROM r JOIN a ON r.k = a.k
