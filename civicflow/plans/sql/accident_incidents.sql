-- One row per accident from the different rows of its offenses.
WITH d AS (SELECT DISTINCT * FROM traffic_accidents),
n AS (SELECT incident_id, neighborhood_id, count(*) AS rows_ FROM d WHERE neighborhood_id IS NOT NULL GROUP BY ALL),
b AS (SELECT incident_id, neighborhood_id FROM n
      QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY rows_ DESC, neighborhood_id) = 1)
SELECT d.incident_id,
       coalesce(list_sort(list(DISTINCT offense_type_id) FILTER (WHERE offense_type_id IS NOT NULL)), []) AS offense_types,
       min(first_occurrence_date) AS first_occurrence_date, min(reported_date) AS reported_date,
       any_value(b.neighborhood_id) AS neighborhood_id,
       bool_or(bicycle_ind = 1) AS bicycle_involved, bool_or(pedestrian_ind = 1) AS pedestrian_involved
FROM d LEFT JOIN b ON d.incident_id = b.incident_id
GROUP BY d.incident_id
