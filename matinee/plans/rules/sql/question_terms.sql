SELECT DISTINCT query_id, term
FROM (SELECT query_id, unnest(words) AS term FROM ${question_words})
ANTI JOIN (SELECT term FROM lexicon WHERE kind = 'stop') USING (term)
