SELECT array_to_string(regexp_extract_all(lower(query), '[\p{L}\p{N}]+'), ' ') AS question, count(*) AS n_asked
FROM ${request_payload}
WHERE question <> ''
GROUP BY question
QUALIFY 500 * n_asked >= sum(n_asked) OVER ()
