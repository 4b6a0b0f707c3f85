WITH lines AS (
    SELECT line_id, fetched_at, CASE WHEN json_valid(payload) THEN payload END::JSON AS page FROM page_feed
)
SELECT line_id, fetched_at, page ->> 'url' AS url, page ->> 'title' AS title,
       if(json_type(page, 'genres') = 'ARRAY', page ->> '$.genres[*]', NULL) AS genres,
       page ->> 'details_release_date' AS details_release_date,
       page ->> 'awards' AS awards,
       page ->> 'boxoffice_budget' AS boxoffice_budget,
       if(json_type(page, 'credit') = 'ARRAY', page ->> '$.credit[*]', NULL) AS credit,
       if(json_type(page, 'critics_review_count') LIKE '%BIGINT', page ->> 'critics_review_count', NULL)::BIGINT
           AS critics_review_count,
       page ->> 'details_also_known_as' AS details_also_known_as,
       page ->> 'details_countries_of_origin' AS details_countries_of_origin,
       page ->> 'details_filming_locations' AS details_filming_locations,
       page ->> 'details_language' AS details_language,
       page ->> 'details_official_site' AS details_official_site,
       page ->> 'details_production_companies' AS details_production_companies,
       if(json_type(page, 'episode_count') LIKE '%BIGINT', page ->> 'episode_count', NULL)::BIGINT AS episode_count,
       page ->> 'featured_review' AS featured_review,
       if(json_type(page, 'imdb_rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), page ->> 'imdb_rating', NULL)::DOUBLE
           AS imdb_rating,
       if(json_type(page, 'imdb_rating_count') LIKE '%BIGINT', page ->> 'imdb_rating_count', NULL)::BIGINT
           AS imdb_rating_count,
       page ->> 'media_type' AS media_type,
       if(json_type(page, 'popularity') LIKE '%BIGINT', page ->> 'popularity', NULL)::BIGINT AS popularity,
       page ->> 'presentation' AS presentation,
       if(json_type(page, 'review_count') LIKE '%BIGINT', page ->> 'review_count', NULL)::BIGINT AS review_count,
       if(json_type(page, 'review_rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), page ->> 'review_rating', NULL)::DOUBLE
           AS review_rating,
       page ->> 'specs_aspect_ratio' AS specs_aspect_ratio,
       page ->> 'specs_color' AS specs_color,
       page ->> 'specs_sound_mix' AS specs_sound_mix,
       page ->> 'storyline' AS storyline,
       if(json_type(page, 'top_cast') = 'ARRAY', page ->> '$.top_cast[*]', NULL) AS top_cast
FROM lines
WHERE json_type(page, 'url') = 'VARCHAR' AND (page ->> 'url') <> ''
