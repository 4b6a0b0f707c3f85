WITH plots AS (
    SELECT movie_id,
           regexp_extract_all(first(storyline ORDER BY length(storyline) DESC, storyline), '[^ \t\r\n]+') AS words
    FROM ${movies_info}
    WHERE movie_id IS NOT NULL AND storyline IS NOT NULL
    GROUP BY movie_id
),
passages AS (
    SELECT movie_id, place, words[48 * place + 1 : 48 * place + 64] AS passage
    FROM (SELECT *, unnest(range(len(words) // 48 + 1)) AS place FROM plots WHERE len(words) > 0)
    WHERE place = 0 OR 48 * (place - 1) + 64 < len(words)
)
SELECT movie_id, place::INT AS chunk_index, array_to_string(passage, ' ') AS chunk, len(passage)::INT AS n_words
FROM passages
