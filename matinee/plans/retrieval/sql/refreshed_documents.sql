WITH earlier AS MATERIALIZED ${film_documents},
crawled AS MATERIALIZED ${page_upsert},
later AS (WITH title_pages AS (SELECT * EXCLUDE (page_id, action, line_id) FROM crawled) FROM ${film_documents})
SELECT movie_id, if(later.movies_json = earlier.movies_json, 'keep', 'update') AS action, later.movies_json
FROM later LEFT JOIN earlier USING (movie_id)
