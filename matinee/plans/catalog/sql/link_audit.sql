WITH ids AS (
    SELECT url, imdb_id AS strict_id, nullif(regexp_extract(url, '/t+([0-9]+)', 1), '') AS loose_id
    FROM ${keyed_pages}
),
findings AS (
    SELECT movieid, 1 AS precedence, 'matched' AS outcome, url FROM links JOIN ids ON imdbid = strict_id
    UNION ALL SELECT movieid, 2, 'url_form', url FROM links JOIN ids ON imdbid = loose_id
    UNION ALL SELECT movieid, 3, 'id_form', url FROM links JOIN ids ON ltrim(imdbid, 't0') = ltrim(loose_id, 't0')
    UNION ALL SELECT movieid, 4, 'no_page', NULL FROM links WHERE imdbid IS NOT NULL
    UNION ALL SELECT movieid, 5, 'no_link', NULL FROM movies
)
SELECT movieid AS movie_id, outcome, url
FROM findings SEMI JOIN movies USING (movieid)
QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY precedence, url) = 1
