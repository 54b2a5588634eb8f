-- Distinct non-null request neighbourhood values.
SELECT CAST(count(DISTINCT neighborhood) AS BIGINT) AS neighborhood_distinct FROM service_requests
