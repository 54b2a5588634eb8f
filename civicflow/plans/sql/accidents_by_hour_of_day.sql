-- Accident rows per hour of first occurrence, weekday or weekend.
SELECT CAST(hour(first_occurrence_date) AS INTEGER) AS hour,
       dayofweek(first_occurrence_date) IN (0, 6) AS weekend, CAST(count(*) AS BIGINT) AS accidents
FROM traffic_accidents
WHERE first_occurrence_date IS NOT NULL
GROUP BY 1, 2
