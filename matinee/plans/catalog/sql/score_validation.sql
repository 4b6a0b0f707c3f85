SELECT movieid, tagid, relevance,
       CASE WHEN coalesce(movieid, '') = '' OR coalesce(tagid, '') = '' OR coalesce(relevance, '') = ''
                THEN 'missing_value'
            WHEN number IS NULL OR isnan(number) THEN 'not_a_number'
            WHEN number < 0 OR number > 1 THEN 'out_of_range'
            WHEN NOT EXISTS (SELECT 1 FROM genome_tags t WHERE t.tagid = s.tagid) THEN 'unknown_tag'
            WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieid = s.movieid) THEN 'unknown_movie'
       END AS reason
FROM (SELECT *, try_cast(relevance AS DOUBLE) AS number FROM genome_scores) s
WHERE reason IS NOT NULL
