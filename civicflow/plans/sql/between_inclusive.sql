-- Whether each first-occurrence month-day lies in 03-20..06-20.
SELECT incident_id, first_occurrence_date, strftime(CAST(first_occurrence_date AS DATE), '%m-%d') AS month_day,
       strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '03-20' AND '06-20' AS in_spring
FROM traffic_accidents
