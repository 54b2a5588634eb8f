-- Accident rows per neighbourhood and offense type.
SELECT neighborhood_id, offense_type_id, CAST(count(*) AS BIGINT) AS crime_count
FROM traffic_accidents GROUP BY 1, 2
