SELECT movieid AS movie_id, tagid AS tag_id, max(try_cast(relevance AS DOUBLE)) AS weight
FROM ${relevance_filter}
WHERE try_cast(relevance AS DOUBLE) <= 1 AND movieid IS NOT NULL AND tagid IN (SELECT tagid FROM genome_tags)
GROUP BY movieid, tagid
