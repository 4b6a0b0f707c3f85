WITH lists AS (SELECT query_id, list(movie_id ORDER BY rank) AS films FROM ${similarity_topk} GROUP BY query_id)
SELECT q.query_id, CASE WHEN blank THEN 'blank' WHEN films IS NULL THEN 'no_context' ELSE 'ok' END AS status,
       coalesce(len(films), 0)::INT AS n_context, coalesce(films, []) AS movie_ids
FROM ${question_words} q LEFT JOIN lists ON q.query_id = lists.query_id AND NOT blank
