SELECT request_id, len(list_filter(leaks, lambda leak: leak))::INT AS n_leaks,
       array_to_string(list_transform(lines, lambda line, place: if(leaks[place], '[removed]', line)), chr(10))
           AS answer
FROM (
    SELECT request_id, string_split(answer, chr(10)) AS lines,
           list_transform(lines,
               lambda line: regexp_matches(line, 'movie_id|imdb_id|genome_tags|relevance[ :="]*[0-9]', 'i'))
               AS leaks
    FROM ${shown_answers}
)
