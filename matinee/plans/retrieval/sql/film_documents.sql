SELECT movie_id, first(movies_json ORDER BY length(movies_json) DESC, movies_json) AS movies_json,
       count(*) AS n_documents
FROM ${record_documents}
WHERE movie_id IS NOT NULL
GROUP BY movie_id
