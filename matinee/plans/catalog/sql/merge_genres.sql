SELECT movie_id, url, ml20_genres, genres FROM ${metadata_join}
