SELECT movie_id, title, string_split(genres, '|') AS ml20_genres, imdb_id FROM ${link_join}
