SELECT request_id, row_index, request_ts, model_name, model_version, query,
       if(json_type(prediction) = 'VARCHAR', prediction ->> '$', NULL) AS answer
FROM (
    SELECT *,
           (CASE WHEN json_valid(response) THEN response END::JSON -> '$.predictions[*]')[row_index + 1] AS prediction
    FROM ${request_payload} JOIN ${inference_log} USING (request_id)
)
