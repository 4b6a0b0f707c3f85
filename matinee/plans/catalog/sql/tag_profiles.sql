SELECT movie_id, '[' || string_agg(entry, ',' ORDER BY tag NULLS FIRST, relevance) || ']' AS genome_tags
FROM (
    SELECT *, json_merge_patch('{}', json_object('tag', tag, 'relevance', relevance))::VARCHAR AS entry
    FROM ${tag_lookup_join}
)
GROUP BY movie_id
