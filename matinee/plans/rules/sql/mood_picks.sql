WITH wishes AS (
    SELECT DISTINCT query_id, genre
    FROM (SELECT query_id, unnest(words) AS term FROM ${question_words}) JOIN lexicon USING (term)
    WHERE kind = 'mood'
),
shared AS (
    SELECT query_id, movie_id, count(*)::INT AS n_genres, imdb_rating
    FROM wishes JOIN (SELECT movie_id, imdb_rating, unnest(genres) AS genre FROM ${film_facts}) USING (genre)
    GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY n_genres DESC, imdb_rating DESC NULLS LAST, movie_id)::INT
           AS rank,
       movie_id, n_genres, imdb_rating
FROM shared
QUALIFY rank <= 4
