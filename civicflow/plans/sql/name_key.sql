-- Each request's neighbourhood with its name key.
SELECT case_summary, neighborhood, lower(replace(replace(neighborhood, ' ', ''), '-', '')) AS name_key FROM service_requests
