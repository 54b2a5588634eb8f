-- Distinct non-null request neighbourhood values plus one.
SELECT CAST(count(DISTINCT neighborhood) + 1 AS INTEGER) AS neighborhood_count FROM service_requests
