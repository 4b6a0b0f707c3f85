WITH genres AS (SELECT DISTINCT movieid AS movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
shown AS (
    SELECT DISTINCT request_id, user_id, request_ts, movie_id, list_position(context_ids, movie_id) AS place
    FROM (SELECT *, unnest(context_ids) AS movie_id FROM payload_log)
    WHERE movie_id IS NOT NULL
),
votes AS (SELECT DISTINCT * FROM feedback JOIN genres USING (movie_id) WHERE genre <> ''),
tastes AS (
    SELECT s.request_id, s.movie_id, sum(if(liked, 1, -1)) AS taste
    FROM (SELECT * FROM shown JOIN genres USING (movie_id)) s JOIN votes USING (user_id, genre)
    WHERE voted_at < request_ts
    GROUP BY ALL
)
SELECT request_id, movie_id, coalesce(taste, 0)::BIGINT AS affinity,
       row_number() OVER (PARTITION BY request_id ORDER BY affinity DESC, place)::INT AS rank
FROM shown LEFT JOIN tastes USING (request_id, movie_id)
