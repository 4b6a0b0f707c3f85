WITH citations AS (
    SELECT request_id, page_id, count(*)::INT AS n_mentions
    FROM (
        SELECT request_id, unnest(regexp_extract_all(answer, '/title/tt([0-9]+)', 1)) AS page_id
        FROM ${shown_answers}
    )
    GROUP BY ALL
),
owners AS (SELECT ltrim(imdb_id, 't0') AS number, list(movie_id) AS films FROM ${movie_catalog} GROUP BY number)
SELECT request_id, page_id, n_mentions,
       CASE WHEN films IS NULL THEN 'not_in_catalog'
            WHEN list_has_any(films, context_ids) THEN 'grounded'
            ELSE 'outside_context'
       END AS verdict
FROM citations JOIN ${inference_log} USING (request_id) LEFT JOIN owners ON number = ltrim(page_id, 't0')
