SELECT imdb_id, * EXCLUDE (imdb_id, listed)
       REPLACE (list_filter(listed, lambda genre, place: list_position(listed, genre) = place) AS genres)
FROM (
    SELECT *, list_concat(coalesce(ml20_genres, []), coalesce(genres, [])) AS listed
    FROM ${movie_catalog} LEFT JOIN ${keyed_pages} USING (imdb_id)
)
