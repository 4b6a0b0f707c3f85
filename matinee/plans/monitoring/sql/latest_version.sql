SELECT name, version, last_updated_timestamp
FROM (SELECT name FROM model_versions UNION SELECT model_name FROM payload_log) LEFT JOIN model_versions USING (name)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY last_updated_timestamp DESC, version DESC) = 1
