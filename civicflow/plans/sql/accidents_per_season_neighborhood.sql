-- Accident rows per season of first occurrence and neighbourhood name key.
SELECT season, name_key, CAST(count(*) AS BIGINT) AS accidents
FROM (SELECT CASE WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '03-20' AND '06-20' THEN 'spring' WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '06-21' AND '09-21' THEN 'summer' WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '09-22' AND '12-20' THEN 'fall' ELSE 'winter' END AS season, lower(replace(replace(neighborhood_id, ' ', ''), '-', '')) AS name_key
      FROM traffic_accidents) t
GROUP BY season, name_key
