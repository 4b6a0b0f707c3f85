WITH named AS (SELECT query_id, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}-]+')) AS genre FROM questions),
listed AS (SELECT movieid AS movie_id, lower(trim(unnest(string_split(genres, '|')), ' ')) AS genre FROM movies)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, movie_id)::INT AS rank, movie_id, score
FROM ${question_film_cosines}
SEMI JOIN (SELECT * FROM named JOIN listed USING (genre)) USING (query_id, movie_id)
QUALIFY rank <= 4
