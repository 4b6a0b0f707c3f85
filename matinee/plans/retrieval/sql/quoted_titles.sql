SELECT DISTINCT query_id, regexp_extract(query, $$(?:^| )'([^']+)'$$, 1) AS title FROM questions
