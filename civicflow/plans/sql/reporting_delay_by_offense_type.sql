-- Hours from occurrence to report per offense type.
SELECT offense_type_id, CAST(count(*) AS BIGINT) AS reports, avg(h) AS mean_delay_hours,
       CAST(count(*) FILTER (WHERE h > 24) AS BIGINT) AS late_reports,
       CAST(count(*) FILTER (WHERE h < 0) AS BIGINT) AS reported_before_occurrence
FROM (SELECT offense_type_id,
             CAST(epoch_us(reported_date) - epoch_us(first_occurrence_date) AS DOUBLE) / 3600000000.0 AS h
      FROM traffic_accidents
      WHERE reported_date IS NOT NULL AND first_occurrence_date IS NOT NULL) t
GROUP BY offense_type_id
