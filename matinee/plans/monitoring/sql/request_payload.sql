WITH envelopes AS (
    SELECT request_id, CASE WHEN json_valid(request) THEN request END::JSON AS body,
           list_position(body ->> '$.dataframe_split.columns[*]', 'query') AS place,
           body -> '$.dataframe_split.data[*]' AS entries
    FROM ${inference_log}
)
SELECT request_id, (generate_subscripts(entries, 1) - 1)::INT AS row_index, (unnest(entries) ->> '$[*]')[place] AS query
FROM envelopes
WHERE place > 0 AND len(list_filter(entries, lambda entry: json_type(entry) = 'ARRAY')) = len(entries)
