SELECT query_id, count(weight) AS n_hits, coalesce(sum(weight), 0)::BIGINT AS score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM (SELECT query_id, unnest(list_append(words, NULL)) AS term FROM ${question_words})
LEFT JOIN (SELECT term, max(weight) AS weight FROM lexicon WHERE kind = 'sentiment' GROUP BY term) USING (term)
GROUP BY query_id
