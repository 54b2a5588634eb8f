-- Each accident's report month-day.
SELECT incident_id, reported_date, strftime(CAST(reported_date AS DATE), '%m-%d') AS month_day FROM traffic_accidents
