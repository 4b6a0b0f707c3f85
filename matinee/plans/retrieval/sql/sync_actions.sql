SELECT coalesce(m.movieid, v.movie_id) AS movie_id,
       CASE WHEN m.movieid IS NULL THEN 'delete'
            WHEN v.movie_id IS NULL THEN 'insert'
            WHEN v.movie_id NOT IN (
                SELECT movie_id
                FROM ${usable_film_vectors} WHERE embedder_id = 'emb-b'
            ) THEN 'reembed'
            WHEN m.movieid IN (SELECT movieid FROM links JOIN ${page_upsert} ON imdbid = page_id WHERE action <> 'kept')
                THEN 'update'
            ELSE 'keep'
       END AS action
FROM (SELECT DISTINCT movieid FROM movies WHERE movieid IS NOT NULL) m
FULL JOIN movie_vectors v ON m.movieid = v.movie_id
