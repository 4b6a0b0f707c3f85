WITH quoted AS (
    SELECT user_id, request_ts, regexp_extract(query, $$(?:^| )'([^']+)'$$, 1) AS title
    FROM ${request_payload} JOIN ${inference_log} USING (request_id)
),
titles AS (SELECT title FROM quoted UNION SELECT title FROM movies UNION SELECT title FROM title_pages),
keyed AS ${title_keys}
SELECT title_key, count(*) AS n_questions, count(DISTINCT user_id) AS n_users, max(request_ts) AS last_asked,
       title_key IN (SELECT title_key FROM title_pages JOIN keyed USING (title)) AS has_page
FROM quoted JOIN keyed USING (title)
WHERE title_key <> '' AND title_key NOT IN (SELECT title_key FROM movies JOIN keyed USING (title))
GROUP BY title_key
