SELECT (SELECT count(*) FROM genome_scores) AS n_rows, (SELECT count(*) FROM ${relevance_filter}) AS n_kept
