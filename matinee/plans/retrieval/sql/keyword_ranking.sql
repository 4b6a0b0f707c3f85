WITH texts AS (
    SELECT DISTINCT movie_id, title AS text FROM ${movies_info}
    UNION ALL SELECT DISTINCT movie_id, storyline FROM ${movies_info}
),
counts AS (
    SELECT movie_id, term, count(*)::DOUBLE AS f
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM texts)
    WHERE movie_id IS NOT NULL
    GROUP BY movie_id, term
),
weights AS (
    SELECT movie_id, term,
           ln(1 + (films - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * words / mean)) AS weight
    FROM (
        SELECT *, count(*) OVER (PARTITION BY term)::DOUBLE AS n, sum(f) OVER (PARTITION BY movie_id) AS words
        FROM counts
    ),
         (SELECT count(DISTINCT movie_id) AS films, sum(f) / count(DISTINCT movie_id) AS mean FROM counts)
),
scored AS (
    SELECT query_id, movie_id, round(sum(weight), 6) AS score
    FROM ${question_terms} JOIN weights USING (term)
    GROUP BY query_id, movie_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, movie_id)::INT AS rank, movie_id, score
FROM scored
