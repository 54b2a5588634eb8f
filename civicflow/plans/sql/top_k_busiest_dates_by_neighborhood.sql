-- Month-days among the three highest request counts per neighbourhood name key.
SELECT name_key, month_day, requests, CAST(count_rank AS INTEGER) AS count_rank
FROM (SELECT name_key, month_day, requests,
             dense_rank() OVER (PARTITION BY name_key ORDER BY requests DESC) AS count_rank
      FROM (SELECT lower(replace(replace(neighborhood, ' ', ''), '-', '')) AS name_key,
                   strftime(CAST(case_created_date AS DATE), '%m-%d') AS month_day,
                   CAST(count(*) AS BIGINT) AS requests
            FROM service_requests
            WHERE neighborhood IS NOT NULL AND case_created_date IS NOT NULL
            GROUP BY 1, 2) g) r
WHERE count_rank <= 3
