SELECT 'genome_scores' AS source, count(*) AS n_rows FROM genome_scores
UNION ALL SELECT 'genome_tags', count(*) FROM genome_tags
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'links', count(*) FROM links
UNION ALL SELECT 'title_pages', count(*) FROM title_pages
