SELECT request_date, model_name, model_version, count(*) AS n_requests, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_http_errors,
       count(*) FILTER (status <> 'ok') AS n_unanswered,
       avg(execution_ms) AS mean_ms, max(execution_ms) AS max_ms
FROM ${inference_log} JOIN ${response_payload} USING (request_id)
GROUP BY ALL
