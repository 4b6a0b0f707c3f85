SELECT request_id, n_blocked, if(n_blocked = 0, 'ok', 'withheld') AS status, if(n_blocked = 0, answer, NULL) AS answer
FROM (
    SELECT *,
           len(list_filter(regexp_extract_all(lower(answer), '[\p{L}\p{N}]+'), lambda word: word IN harmful))
               AS n_blocked
    FROM ${shown_answers}, (SELECT list(term) AS harmful FROM lexicon WHERE kind = 'block')
)
