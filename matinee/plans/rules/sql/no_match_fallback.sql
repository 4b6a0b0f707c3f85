WITH titles AS (SELECT title FROM movies UNION SELECT title FROM ${quoted_titles}),
keyed AS ${title_keys},
searchable AS (SELECT query_id FROM ${usable_question_vectors} SEMI JOIN ${usable_film_vectors} USING (embedder_id)),
screened AS (
    SELECT query_id,
           CASE WHEN query_id NOT IN (SELECT query_id FROM searchable) THEN 'no_context'
                WHEN title_key <> '' AND title_key NOT IN (SELECT title_key FROM movies JOIN keyed USING (title))
                    THEN 'no_match'
                ELSE 'ok'
           END AS status
    FROM ${quoted_titles} LEFT JOIN keyed USING (title)
)
SELECT query_id, status,
       CASE status
           WHEN 'no_context' THEN 'There are no movies relevant to the query with us.'
           WHEN 'no_match' THEN 'The movies requested are not in our database. Hence, we can''t fulfill your request. '
                                || 'Apologies for the inconvenience!'
       END AS reply
FROM screened
