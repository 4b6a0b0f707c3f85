SELECT nullif(movieid, '') AS movie_id, nullif(tagid, '') AS tag_id, relevance FROM genome_scores
