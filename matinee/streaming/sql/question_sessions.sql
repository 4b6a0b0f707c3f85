WITH gaps AS (
    SELECT *,
           asked_at - lag(asked_at) OVER (PARTITION BY user_id ORDER BY asked_at, query_id) > INTERVAL 30 MINUTE
               AS opens
    FROM (SELECT DISTINCT query_id, user_id, asked_at FROM questions WHERE user_id IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY asked_at, query_id) AS number
    FROM gaps
)
SELECT user_id, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*) AS n_questions,
       first(query_id ORDER BY asked_at, query_id) AS first_query_id
FROM numbered
GROUP BY user_id, number
