SELECT date_trunc('hour', request_ts) AS window_start, model_name, count(*) AS n_requests,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_errors, avg(execution_ms) AS mean_ms
FROM ${inference_log}
GROUP BY ALL
