SELECT row_number() OVER (ORDER BY n_tags DESC, movie_id NULLS LAST) AS position, movie_id, n_tags
FROM ${tags_per_movie}
