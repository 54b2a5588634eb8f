-- Row number 1 of a per-type window over neighbourhood counts.
SELECT crime_count, neighborhood_id, offense_type_id
FROM (SELECT crime_count, neighborhood_id, offense_type_id,
             row_number() OVER (PARTITION BY offense_type_id
                                ORDER BY crime_count DESC, neighborhood_id ASC NULLS LAST) AS rn
      FROM (SELECT neighborhood_id, offense_type_id, CAST(count(*) AS BIGINT) AS crime_count
            FROM traffic_accidents GROUP BY neighborhood_id, offense_type_id) g) r
WHERE rn = 1
