-- Accidents per report month-day, counting non-null month-days only.
SELECT month_day, CAST(count(month_day) AS BIGINT) AS num_traffic_accidents
FROM (SELECT strftime(CAST(reported_date AS DATE), '%m-%d') AS month_day FROM traffic_accidents) t
GROUP BY month_day
