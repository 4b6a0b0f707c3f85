SELECT nullif(movieid, '') AS movie_id, tagid AS tag_id, nullif(tag, '') AS tag, relevance
FROM ${relevance_filter} JOIN genome_tags USING (tagid)
WHERE tagid <> ''
