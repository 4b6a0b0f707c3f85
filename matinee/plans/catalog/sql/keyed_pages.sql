SELECT * RENAME (title AS imdb_title), regexp_replace(string_split(url, '/')[-2], '^t+', '') AS imdb_id
FROM title_pages
