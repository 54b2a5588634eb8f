-- Report month-days numbered by accident volume, ties to the earlier month-day.
SELECT CAST(row_number() OVER (ORDER BY n DESC, md ASC NULLS LAST) AS INTEGER) AS rank,
       md AS traffic_accident_date, n AS num_traffic_accidents
FROM (SELECT md, CAST(count(md) AS BIGINT) AS n
      FROM (SELECT strftime(CAST(reported_date AS DATE), '%m-%d') AS md FROM traffic_accidents) t
      GROUP BY md) g
