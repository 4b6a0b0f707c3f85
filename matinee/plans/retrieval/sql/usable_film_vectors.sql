SELECT movie_id, embedder_id, embedding::DOUBLE[] AS vector
FROM movie_vectors
WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
  AND len(list_filter(embedding, lambda x: x <> 0)) > 0
