WITH shown AS (
    SELECT movie_id, count(*) AS n_requests, count(*) FILTER (movie_id = leader) AS n_first,
           count(DISTINCT user_id) AS n_users, max(request_ts) AS last_seen
    FROM (
        SELECT DISTINCT request_id, user_id, request_ts, context_ids[1] AS leader, unnest(context_ids) AS movie_id
        FROM payload_log
    )
    GROUP BY movie_id
),
voted AS (
    SELECT movie_id, count(*) FILTER (liked) AS n_likes, count(*) FILTER (NOT liked) AS n_dislikes
    FROM (SELECT movie_id, last(liked ORDER BY voted_at, feedback_id) AS liked FROM feedback GROUP BY user_id, movie_id)
    GROUP BY movie_id
)
SELECT movie_id, coalesce(n_requests, 0) AS n_requests, coalesce(n_first, 0) AS n_first,
       coalesce(n_users, 0) AS n_users,
       last_seen, coalesce(n_likes, 0) AS n_likes, coalesce(n_dislikes, 0) AS n_dislikes
FROM (SELECT DISTINCT movieid AS movie_id FROM movies WHERE movieid IS NOT NULL)
LEFT JOIN shown USING (movie_id) LEFT JOIN voted USING (movie_id)
