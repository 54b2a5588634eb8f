-- Similar address spellings with equal numbers, from all pairs that agree in their numbers.
WITH s AS (
  SELECT incident_address_1 AS a, count(*) AS n, regexp_extract_all(incident_address_1, '[0-9]+') AS numbers,
         translate(incident_address_1, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low
  FROM service_requests WHERE incident_address_1 IS NOT NULL GROUP BY incident_address_1),
p AS (SELECT a, n, numbers, list_distinct([low[i : i + 2] FOR i IN range(1, greatest(length(low) - 2, 1) + 1)]) AS pieces FROM s),
j AS (
  SELECT x.a AS address_a, y.a AS address_b, x.n AS requests_a, y.n AS requests_b,
         len(list_intersect(x.pieces, y.pieces)) AS shared, len(x.pieces) + len(y.pieces) AS both_
  FROM p x JOIN p y ON x.numbers = y.numbers AND x.a < y.a)
SELECT address_a, address_b, shared / (both_ - shared) AS similarity, requests_a, requests_b
FROM j WHERE 10 * shared >= 7 * (both_ - shared)
