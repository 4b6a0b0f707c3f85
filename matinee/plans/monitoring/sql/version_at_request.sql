SELECT request_id, model_name, model_version, version AS expected_version,
       CASE WHEN version = model_version THEN 'current' WHEN version <> model_version THEN 'different'
           ELSE 'unknown' END
           AS verdict
FROM ${inference_log} LEFT JOIN model_versions ON name = model_name AND epoch_ms(last_updated_timestamp) <= request_ts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_updated_timestamp DESC, version DESC) = 1
