WITH titles AS (SELECT title FROM movies UNION SELECT title FROM title_pages),
-- The edit distance counts bytes, so each code point is first given a one-byte stand-in.
letters AS (
    SELECT string_agg(letter, '' ORDER BY code) AS wide, string_agg(chr(code::INT), '' ORDER BY code) AS narrow
    FROM (
        SELECT letter, row_number() OVER () AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(title_key, '.')) AS letter FROM ${title_keys})
    )
),
spellings AS (
    SELECT title, translate(title_key, wide, narrow) AS spelling
    FROM ${title_keys}, letters WHERE title_key <> ''
),
films AS (
    SELECT movieid AS movie_id, spelling, regexp_extract_all(title, '\(([0-9]{4})\)', 1)[-1]::INT AS made
    FROM movies JOIN spellings USING (title)
    WHERE movieid IN (SELECT movie_id FROM ${link_audit} WHERE outcome IN ('no_link', 'no_page'))
),
sites AS (
    SELECT url, spelling, try_cast(regexp_extract(details_release_date, '[0-9]{4}') AS INT) + unnest([-1, 0, 1]) AS made
    FROM title_pages JOIN spellings USING (title)
    WHERE url IS NOT NULL
)
SELECT movie_id, url, min(levenshtein(films.spelling, sites.spelling))::INT AS distance
FROM films JOIN sites USING (made)
WHERE abs(length(films.spelling) - length(sites.spelling)) <= 1
GROUP BY movie_id, url
HAVING distance <= 1
