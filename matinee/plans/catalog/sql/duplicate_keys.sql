SELECT source, key_1, key_2, count(*) AS n_rows, count(DISTINCT content) AS n_variants
FROM (
    SELECT 'genome_scores' AS source, movieid AS key_1, tagid AS key_2, to_json(t) AS content
    FROM genome_scores t WHERE tagid IS NOT NULL
    UNION ALL SELECT 'genome_tags', tagid, NULL, to_json(t) FROM genome_tags t
    UNION ALL SELECT 'movies', movieid, NULL, to_json(t) FROM movies t
    UNION ALL SELECT 'links', movieid, NULL, to_json(t) FROM links t
    UNION ALL SELECT 'title_pages', imdb_id, NULL, to_json(t) FROM ${keyed_pages} t
)
WHERE key_1 IS NOT NULL
GROUP BY source, key_1, key_2
HAVING count(*) > 1
