-- Requests and requests without a closing time per neighbourhood name key.
SELECT name_key, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE case_closed_dttm IS NULL) AS BIGINT) AS open_requests,
       count(*) FILTER (WHERE case_closed_dttm IS NULL) / count(*) AS open_share
FROM (SELECT lower(replace(replace(neighborhood, ' ', ''), '-', '')) AS name_key, case_closed_dttm FROM service_requests) t
GROUP BY name_key
