WITH liked_films AS (
    SELECT request_id, movie_id FROM feedback GROUP BY ALL HAVING last(liked ORDER BY voted_at, feedback_id)
),
places AS (
    SELECT model_name, model_version, min(list_position(context_ids, movie_id)) AS place
    FROM ${inference_log} JOIN liked_films USING (request_id)
    GROUP BY request_id, model_name, model_version
)
SELECT model_name, model_version, count(*) AS n_judged, count(*) FILTER (place = 1) / count(*) AS top1_rate,
       avg(coalesce(1 / place, 0)) AS mrr
FROM places
GROUP BY ALL
