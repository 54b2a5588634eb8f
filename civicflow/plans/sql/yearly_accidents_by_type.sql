-- Accident rows and distinct incidents per year of first occurrence and offense type.
SELECT CAST(year(first_occurrence_date) AS INTEGER) AS year, offense_type_id,
       CAST(count(*) AS BIGINT) AS offenses, CAST(count(DISTINCT incident_id) AS BIGINT) AS incidents
FROM traffic_accidents
GROUP BY 1, 2
