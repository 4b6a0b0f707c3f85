SELECT query_id, movie_id, round(list_cosine_similarity(q.vector, f.vector), 6) AS score
FROM ${usable_question_vectors} q JOIN ${usable_film_vectors} f USING (embedder_id)
