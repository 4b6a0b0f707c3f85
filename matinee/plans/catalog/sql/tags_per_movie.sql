SELECT movie_id, count(*) AS n_tags FROM ${tag_lookup_join} GROUP BY movie_id
