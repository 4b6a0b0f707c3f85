"""Explicit schemas for the source tables, so that no job relies on schema inference."""

PAGE_FIELDS = {
    "url": "string",
    "title": "string",
    "genres": "array<string>",
    "details_release_date": "string",
    "awards": "string",
    "boxoffice_budget": "string",
    "credit": "array<string>",
    "critics_review_count": "bigint",
    "details_also_known_as": "string",
    "details_countries_of_origin": "string",
    "details_filming_locations": "string",
    "details_language": "string",
    "details_official_site": "string",
    "details_production_companies": "string",
    "episode_count": "bigint",
    "featured_review": "string",
    "imdb_rating": "double",
    "imdb_rating_count": "bigint",
    "media_type": "string",
    "popularity": "bigint",
    "presentation": "string",
    "review_count": "bigint",
    "review_rating": "double",
    "specs_aspect_ratio": "string",
    "specs_color": "string",
    "specs_sound_mix": "string",
    "storyline": "string",
    "top_cast": "array<string>",
}
PAGE_COLUMNS = list(PAGE_FIELDS)

SCHEMAS = {
    "genome_scores": "movieid string, tagid string, relevance string",
    "genome_tags": "tagid string, tag string",
    "movies": "movieid string, title string, genres string",
    "links": "movieid string, imdbid string, tmdbid string",
    "title_pages": ", ".join(
        f"{name} {data_type}" for name, data_type in PAGE_FIELDS.items()
    ),
    "page_feed": "line_id bigint, fetched_at timestamp_ntz, payload string",
    "movie_vectors": "movie_id string, embedder_id string, embedding array<float>",
    "questions": (
        "query_id bigint, user_id bigint, asked_at timestamp_ntz, query string, "
        "embedder_id string, embedding array<float>, intent_label string"
    ),
    "payload_log": (
        "request_id bigint, user_id bigint, request_ts timestamp_ntz, model_name string, "
        "model_version bigint, status_code int, execution_ms bigint, request string, response string, "
        "context_ids array<string>"
    ),
    "feedback": (
        "feedback_id bigint, user_id bigint, request_id bigint, movie_id string, "
        "voted_at timestamp_ntz, liked boolean"
    ),
    "model_versions": "name string, version bigint, last_updated_timestamp bigint",
    "lexicon": "term string, kind string, weight int, genre string",
}
