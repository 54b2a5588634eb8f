-- Distinct non-null neighbourhood values.
SELECT CAST(count(DISTINCT neighborhood) AS BIGINT) AS distinct_neighborhoods FROM service_requests
