SELECT *, regexp_replace(segment, '^t+', '') AS imdb_id FROM ${url_segment}
