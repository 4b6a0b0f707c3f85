SELECT nullif(movieid, '') AS movieid, nullif(tagid, '') AS tagid, nullif(relevance, '') AS relevance FROM genome_scores
