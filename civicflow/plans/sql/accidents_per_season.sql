-- Accidents with a non-null offense type per season of first occurrence.
SELECT season, CAST(count(offense_type_id) AS BIGINT) AS accidents_per_season
FROM (SELECT offense_type_id,
        CASE WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '03-20' AND '06-20' THEN 'spring'
          WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '06-21' AND '09-21' THEN 'summer'
          WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '09-22' AND '12-20' THEN 'fall'
          ELSE 'winter' END AS season
      FROM traffic_accidents) t
GROUP BY season
