SELECT DISTINCT query_id, query, coalesce(regexp_extract_all(lower(query), '[\p{L}\p{N}]+'), []) AS words,
       coalesce(regexp_full_match(query, '[\p{Z}\t-\r\x{85}\x1c-\x1f]*'), true) AS blank
FROM questions
