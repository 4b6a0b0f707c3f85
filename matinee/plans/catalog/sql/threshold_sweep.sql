WITH thresholds AS (SELECT unnest(range(0, 100, 10))::INT AS threshold_pct),
per_film AS (
    SELECT threshold_pct, count(*) AS n_tags
    FROM genome_scores JOIN genome_tags USING (tagid)
    JOIN thresholds ON try_cast(relevance AS DOUBLE) > threshold_pct::DOUBLE / 100
    WHERE tagid <> ''
    GROUP BY threshold_pct, nullif(movieid, '')
)
SELECT threshold_pct, count(n_tags) AS n_movies, coalesce(sum(n_tags), 0)::BIGINT AS n_pairs,
       coalesce(max(n_tags), 0) AS max_tags
FROM thresholds LEFT JOIN per_film USING (threshold_pct)
GROUP BY threshold_pct
