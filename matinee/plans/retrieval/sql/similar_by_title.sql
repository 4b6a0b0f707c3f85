WITH titles AS (SELECT title FROM movies UNION SELECT title FROM ${quoted_titles}),
keyed AS (SELECT * FROM ${title_keys} WHERE title_key <> ''),
films AS ${usable_film_vectors},
seeds AS (
    SELECT query_id, min(movieid) AS seed_id
    FROM (SELECT * FROM ${quoted_titles} JOIN keyed USING (title))
    JOIN (SELECT * FROM movies JOIN keyed USING (title)) USING (title_key)
    WHERE movieid IN (SELECT movie_id FROM films)
    GROUP BY query_id
),
seed AS MATERIALIZED (SELECT * FROM seeds JOIN films ON movie_id = seed_id),
scored AS (
    SELECT query_id, seed_id, other.movie_id, round(list_cosine_similarity(seed.vector, other.vector), 6) AS score
    FROM seed JOIN films other ON other.embedder_id = seed.embedder_id AND other.movie_id <> seed_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, movie_id)::INT AS rank,
       seed_id, movie_id, score
FROM scored
QUALIFY rank <= 4
