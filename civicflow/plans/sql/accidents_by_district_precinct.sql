-- Accidents, incidents, cyclist and pedestrian accidents per district and precinct.
SELECT district_id, precinct_id, CAST(count(*) AS BIGINT) AS accidents,
       CAST(count(DISTINCT incident_id) AS BIGINT) AS distinct_incidents,
       CAST(count(*) FILTER (WHERE bicycle_ind = 1) AS BIGINT) AS bicycle_accidents,
       CAST(count(*) FILTER (WHERE pedestrian_ind = 1) AS BIGINT) AS pedestrian_accidents
FROM traffic_accidents
GROUP BY district_id, precinct_id
