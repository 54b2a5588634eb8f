-- Per accident neighbourhood, the report month-day with the fewest rows.
SELECT neighborhood_id, n AS num_traffic_accidents, md AS traffic_accident_date
FROM (SELECT neighborhood_id, md, n,
             row_number() OVER (PARTITION BY neighborhood_id ORDER BY n ASC, md ASC NULLS LAST) AS rn
      FROM (SELECT neighborhood_id, md, CAST(count(md) AS BIGINT) AS n
            FROM (SELECT neighborhood_id, strftime(CAST(reported_date AS DATE), '%m-%d') AS md FROM traffic_accidents) t
            GROUP BY 1, 2) g) r
WHERE rn = 1
