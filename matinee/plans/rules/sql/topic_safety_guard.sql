WITH lists AS (
    SELECT coalesce(list(term) FILTER (kind = 'block'), []) AS harmful,
           coalesce(list(term) FILTER (kind IN ('topic', 'mood')), []) AS topical
    FROM lexicon
)
SELECT query_id,
       CASE WHEN blank THEN 'blank'
            WHEN list_has_any(words, harmful) THEN 'blocked'
            WHEN list_has_any(words, topical) THEN 'ok'
            ELSE 'off_topic'
       END AS status,
       list_sort(list_intersect(words, harmful)) AS blocked_terms
FROM ${question_words}, lists
