SELECT * FROM genome_scores WHERE try_cast(relevance AS DOUBLE) > 0.4::DOUBLE
