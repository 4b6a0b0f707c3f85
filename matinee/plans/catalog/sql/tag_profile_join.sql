SELECT * FROM ${movie_catalog} LEFT JOIN ${tag_profiles} USING (movie_id)
