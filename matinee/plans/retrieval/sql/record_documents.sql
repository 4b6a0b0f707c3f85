SELECT movie_id,
       json_merge_patch('{}', to_json(film))::VARCHAR AS movies_json
FROM (
    SELECT title, genome_tags::JSON AS genome_tags, genres, storyline, awards,
           if(isfinite(imdb_rating), to_json(imdb_rating), to_json(to_json(imdb_rating)::VARCHAR || '')) AS imdb_rating,
           if(isfinite(review_rating), to_json(review_rating), to_json(to_json(review_rating)::VARCHAR || ''))
               AS review_rating,
           top_cast, credit,
           * EXCLUDE (title, genome_tags, genres, storyline, awards, imdb_rating, review_rating, top_cast, credit)
    FROM ${movies_info}
) film
