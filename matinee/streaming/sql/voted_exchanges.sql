SELECT DISTINCT feedback_id, request_id, movie_id, liked, model_name, model_version,
       list_position(context_ids, movie_id)::INT AS place
FROM feedback JOIN payload_log USING (request_id)
WHERE voted_at BETWEEN request_ts AND request_ts + INTERVAL 1 HOUR
