-- Accidents with a cyclist, a pedestrian or either per season of first occurrence.
SELECT season, CAST(count(*) AS BIGINT) AS accidents,
       CAST(count(*) FILTER (WHERE bicycle_ind = 1) AS BIGINT) AS bicycle_accidents,
       CAST(count(*) FILTER (WHERE pedestrian_ind = 1) AS BIGINT) AS pedestrian_accidents,
       CAST(count(*) FILTER (WHERE bicycle_ind = 1 OR pedestrian_ind = 1) AS BIGINT) AS either_accidents
FROM (SELECT CASE WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '03-20' AND '06-20' THEN 'spring' WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '06-21' AND '09-21' THEN 'summer' WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '09-22' AND '12-20' THEN 'fall' ELSE 'winter' END AS season, bicycle_ind, pedestrian_ind
      FROM traffic_accidents) t
GROUP BY season
