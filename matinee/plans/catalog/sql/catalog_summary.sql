WITH jobs AS (SELECT unnest(['tag_profiles', 'movie_catalog', 'movies_info']) AS job),
stored AS (
    SELECT 'tag_profiles' AS job, movie_id FROM ${tag_profiles}
    UNION ALL SELECT 'movie_catalog', movie_id FROM ${movie_catalog}
    UNION ALL SELECT 'movies_info', movie_id FROM ${movies_info}
)
SELECT jobs.job, count(stored.job) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       count(stored.job) - count(movie_id) AS n_null_ids
FROM jobs LEFT JOIN stored ON jobs.job = stored.job
GROUP BY jobs.job
