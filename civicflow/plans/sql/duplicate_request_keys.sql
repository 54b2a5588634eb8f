-- Request merge keys held by two or more rows, with their different rows.
SELECT case_summary, case_created_dttm, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT case_summary, case_status, case_source, case_created_date, case_created_dttm, case_closed_date, case_closed_dttm, first_call_resolution, customer_zip_code, incident_address_1, incident_address_2, incident_intersection_1, incident_intersection_2, incident_zip_code, longitude, latitude, agency, division, major_area, type, topic, council_district, police_district, neighborhood, count(*) AS copies FROM service_requests GROUP BY ALL) d
GROUP BY case_summary, case_created_dttm
HAVING sum(copies) >= 2
