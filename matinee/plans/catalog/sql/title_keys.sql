-- The key of each distinct title in the relation `titles`, which the enclosing statement defines.
SELECT title, coalesce(array_to_string(list_filter(
           regexp_extract_all(lower(split_part(title, '(', 1)), '[\p{L}\p{N}]+'),
           lambda word: word NOT IN ('the', 'a', 'an')), ' '), '') AS title_key
FROM (SELECT DISTINCT title FROM titles)
