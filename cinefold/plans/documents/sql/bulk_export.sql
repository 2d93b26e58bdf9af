-- uses: movie_documents, person_documents
WITH bodies AS (
    SELECT 'movies' AS index_name, id AS doc_id,
           to_json(struct_pack(actors, actors_names, description, director, genre, id,
                               imdb_rating := CASE WHEN isfinite(imdb_rating) THEN imdb_rating END,
                               title, writers, writers_names)) AS body
    FROM movie_documents WHERE valid
    UNION ALL
    SELECT 'person', id, arg_max(to_json(struct_pack(film_ids, id, full_name, role)), role)
    FROM person_documents WHERE valid GROUP BY id
    UNION ALL
    SELECT 'genre', id, to_json(struct_pack(id, name)) FROM genre WHERE name IS NOT NULL
)
SELECT index_name, doc_id,
       '{"index":{"_index":"' || index_name || '","_id":"' || doc_id || '"}}' AS action,
       body::VARCHAR AS body
FROM bodies
