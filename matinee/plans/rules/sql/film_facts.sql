SELECT movie_id, min(title) AS title, min(url) AS url,
       max(imdb_rating) FILTER (NOT isnan(imdb_rating)) AS imdb_rating,
       max(review_rating) FILTER (NOT isnan(review_rating)) AS review_rating,
       max(imdb_rating_count) AS imdb_rating_count,
       list_distinct(flatten(list(genres))) AS genres
FROM ${movies_info}
WHERE movie_id IS NOT NULL
GROUP BY movie_id
