SELECT movie_id, title, imdb_id, imdb_title, awards, genome_tags, boxoffice_budget, credit,
       critics_review_count, details_also_known_as, details_countries_of_origin, details_filming_locations,
       details_language, details_official_site, details_production_companies, details_release_date,
       episode_count, featured_review, genres, imdb_rating, imdb_rating_count, media_type, popularity,
       presentation, review_count, review_rating, specs_aspect_ratio, specs_color, specs_sound_mix,
       storyline, top_cast, url
FROM ${metadata_join} LEFT JOIN ${tag_profiles} USING (movie_id)
