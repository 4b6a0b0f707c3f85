SELECT movie_id,
       list(tag ORDER BY tag NULLS FIRST, relevance) AS tags,
       list(relevance ORDER BY tag NULLS FIRST, relevance) AS relevances
FROM ${tag_lookup_join}
GROUP BY movie_id
