SELECT query_id, query, if(blank, 'blank', 'ok') AS status,
       if(blank, 'ERROR the question should not be empty', NULL) AS message
FROM ${question_words}
