-- Accident merge keys held by two or more rows, with their different rows.
SELECT incident_id, reported_date, offense_type_id, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT incident_id, offense_id, offense_code, offense_code_extension, offense_type_id, offense_category_id, first_occurrence_date, last_occurrence_date, reported_date, incident_address, geo_x, geo_y, geo_lon, geo_lat, district_id, precinct_id, neighborhood_id, bicycle_ind, pedestrian_ind, count(*) AS copies FROM traffic_accidents GROUP BY ALL) d
GROUP BY incident_id, reported_date, offense_type_id
HAVING sum(copies) >= 2
