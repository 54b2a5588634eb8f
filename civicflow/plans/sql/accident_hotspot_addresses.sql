-- Accident locations whose row count is among the twenty highest counts.
SELECT incident_address, accidents, incidents, vulnerable_user_accidents, CAST(count_rank AS INTEGER) AS count_rank
FROM (SELECT incident_address, accidents, incidents, vulnerable_user_accidents,
             dense_rank() OVER (ORDER BY accidents DESC) AS count_rank
      FROM (SELECT incident_address, CAST(count(*) AS BIGINT) AS accidents,
                   CAST(count(DISTINCT incident_id) AS BIGINT) AS incidents,
                   CAST(count(*) FILTER (WHERE bicycle_ind = 1 OR pedestrian_ind = 1) AS BIGINT) AS vulnerable_user_accidents
            FROM traffic_accidents WHERE incident_address IS NOT NULL GROUP BY incident_address) g) r
WHERE count_rank <= 20
