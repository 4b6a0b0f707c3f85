WITH RECURSIVE ties AS (
    SELECT a.movieid AS film, b.movieid AS other FROM links a JOIN links b ON nullif(a.imdbid, '') = b.imdbid
    UNION SELECT a.movieid, b.movieid FROM links a JOIN links b ON nullif(a.tmdbid, '') = b.tmdbid
),
reached(movie_id, film) AS (
    SELECT movieid, movieid FROM links WHERE movieid IS NOT NULL
    UNION SELECT movie_id, other FROM reached JOIN ties USING (film)
)
SELECT movie_id, min(film) AS group_id, count(film) AS group_size FROM reached GROUP BY movie_id
