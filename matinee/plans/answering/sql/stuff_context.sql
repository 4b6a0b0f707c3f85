WITH shown AS (
    SELECT DISTINCT request_id, unnest(context_ids) AS movie_id, generate_subscripts(context_ids, 1) AS place
    FROM payload_log
)
SELECT request_id, count(movies_json)::INT AS n_documents,
       coalesce(string_agg(movies_json, chr(10) || chr(10) ORDER BY place), '') AS context
FROM (SELECT DISTINCT request_id FROM payload_log)
LEFT JOIN shown USING (request_id)
LEFT JOIN ${film_documents} USING (movie_id)
GROUP BY request_id
