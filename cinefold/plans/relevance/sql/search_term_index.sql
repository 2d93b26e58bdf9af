-- uses: draft_movie_documents
WITH texts AS (
    SELECT id AS film_id,
           unnest(['title', 'description', 'director', 'genre', 'actors_names',
               'writers_names']) AS field,
           unnest([title, description, director, array_to_string(genre, ' '),
                   array_to_string(actors_names, ' '), array_to_string(writers_names, ' ')]) AS text
    FROM draft_movie_documents
), terms AS (
    SELECT film_id, field, lower(unnest(words)) AS term,
           generate_subscripts(words, 1)::INTEGER AS place
    FROM (SELECT *, regexp_extract_all(text, '[\p{L}\p{N}]+') AS words FROM texts)
)
SELECT field, term, film_id, list(place ORDER BY place) AS positions,
       count(*) OVER (PARTITION BY field, term) AS films
FROM terms
GROUP BY field, term, film_id
