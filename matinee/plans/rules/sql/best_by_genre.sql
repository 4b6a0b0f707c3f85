SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY imdb_rating DESC, imdb_rating_count DESC, movie_id)::INT AS rank,
       movie_id, imdb_rating, imdb_rating_count, count(*) OVER (PARTITION BY genre) AS n_films
FROM (
    SELECT DISTINCT movie_id, imdb_rating, imdb_rating_count, lower(trim(unnest(genres), ' ')) AS genre
    FROM ${film_facts}
)
WHERE genre <> '' AND imdb_rating IS NOT NULL AND imdb_rating_count >= 100
QUALIFY rank <= 10
