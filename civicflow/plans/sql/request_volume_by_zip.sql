-- Requests and distinct neighbourhoods per five-digit incident postal code.
SELECT zip5, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT neighborhood) AS BIGINT) AS neighborhoods
FROM (SELECT CASE WHEN regexp_replace(incident_zip_code, '^\s+|\s+$', '', 'g') <> ''
                  THEN substr(regexp_replace(incident_zip_code, '^\s+|\s+$', '', 'g'), 1, 5) END AS zip5,
             neighborhood
      FROM service_requests) t
GROUP BY zip5
