WITH names AS (
    SELECT movie_id, 'cast' AS part, unnest(top_cast) AS name FROM ${movies_info}
    UNION ALL SELECT movie_id, 'crew', unnest(credit) FROM ${movies_info}
),
people AS (
    SELECT movie_id, array_to_string(regexp_extract_all(lower(name), '[\p{L}\p{N}]+'), ' ') AS person,
           if(count(DISTINCT part) = 2, 'both', min(part)) AS role
    FROM names
    WHERE person <> ''
    GROUP BY movie_id, person
),
best AS (
    SELECT person, row_number() OVER (PARTITION BY person ORDER BY imdb_rating DESC NULLS LAST, movie_id)::INT AS rank,
           movie_id, role, count(*) OVER (PARTITION BY person) AS n_films
    FROM people JOIN ${film_facts} USING (movie_id)
    QUALIFY rank <= 4
),
asked AS MATERIALIZED (SELECT query_id, ' ' || array_to_string(words, ' ') || ' ' AS phrase FROM ${question_words})
SELECT query_id, best.* FROM asked JOIN best ON contains(phrase, ' ' || person || ' ')
