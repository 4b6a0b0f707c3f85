SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, movie_id)::INT AS rank, movie_id, score
FROM ${question_film_cosines}
