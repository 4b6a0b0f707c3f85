SELECT request_id,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN json_type(body, 'predictions') IS DISTINCT FROM 'ARRAY' THEN 'missing_predictions'
            WHEN json_array_length(body, 'predictions') = 0 THEN 'empty_predictions'
            ELSE 'ok'
       END AS status,
       CASE status WHEN 'malformed' THEN 'ERROR status_code: JSONDecodeError'
                   WHEN 'missing_predictions' THEN 'ERROR status_code: KeyError'
                   WHEN 'empty_predictions' THEN 'ERROR status_code: IndexError'
                   ELSE body ->> '$.predictions[0]'
       END AS answer
FROM (SELECT request_id, CASE WHEN json_valid(response) THEN response END::JSON AS body FROM ${inference_log})
