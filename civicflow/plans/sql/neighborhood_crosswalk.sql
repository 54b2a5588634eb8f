-- Request and accident neighbourhood name keys matched, one-sided keys kept.
WITH r AS (SELECT lower(replace(replace(neighborhood, ' ', ''), '-', '')) AS k, count(*) AS n, count(DISTINCT neighborhood) AS s
           FROM service_requests WHERE neighborhood IS NOT NULL GROUP BY 1),
     a AS (SELECT lower(replace(replace(neighborhood_id, ' ', ''), '-', '')) AS k, count(*) AS n, count(DISTINCT neighborhood_id) AS s
           FROM traffic_accidents WHERE neighborhood_id IS NOT NULL GROUP BY 1)
SELECT coalesce(r.k, a.k) AS name_key,
       CAST(coalesce(r.n, 0) AS BIGINT) AS request_rows, CAST(coalesce(a.n, 0) AS BIGINT) AS accident_rows,
       CAST(coalesce(r.s, 0) AS BIGINT) AS request_spellings, CAST(coalesce(a.s, 0) AS BIGINT) AS accident_spellings,
       coalesce(r.n, 0) > 0 AND coalesce(a.n, 0) > 0 AS matched
FROM r FULL OUTER JOIN a ON r.k = a.k
