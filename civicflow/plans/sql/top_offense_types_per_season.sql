-- Offense types among the three highest counts per season of first occurrence.
SELECT season, offense_type_id, accidents, CAST(count_rank AS INTEGER) AS count_rank
FROM (SELECT season, offense_type_id, accidents,
             dense_rank() OVER (PARTITION BY season ORDER BY accidents DESC) AS count_rank
      FROM (SELECT CASE WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '03-20' AND '06-20' THEN 'spring' WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '06-21' AND '09-21' THEN 'summer' WHEN strftime(CAST(first_occurrence_date AS DATE), '%m-%d') BETWEEN '09-22' AND '12-20' THEN 'fall' ELSE 'winter' END AS season, offense_type_id,
                   CAST(count(*) AS BIGINT) AS accidents
            FROM traffic_accidents WHERE offense_type_id IS NOT NULL GROUP BY 1, 2) g) r
WHERE count_rank <= 3
