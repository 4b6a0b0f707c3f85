SELECT nullif(m.movieid, '') AS movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres,
       nullif(imdbid, '') AS imdb_id
FROM movies m LEFT JOIN links l ON nullif(m.movieid, '') = l.movieid
