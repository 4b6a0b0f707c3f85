SELECT url, imdb_title AS title, imdb_id AS page_id,
       CASE WHEN NOT coalesce(regexp_full_match(imdb_id, '[0-9]+'), false) THEN 'bad_url'
            WHEN imdb_id IN (SELECT imdbid FROM links) THEN 'no_movie'
            ELSE 'no_link'
       END AS reason
FROM ${keyed_pages} ANTI JOIN ${movie_catalog} USING (imdb_id)
