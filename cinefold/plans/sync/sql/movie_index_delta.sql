-- uses: movie_documents, sync_stream
WITH compared AS (
    SELECT id,
           CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           list_sort(list_distinct([
               CASE WHEN old.title IS DISTINCT FROM new.title THEN 'title' END,
               CASE WHEN old.description IS DISTINCT FROM new.description THEN 'description' END,
               CASE WHEN old.imdb_rating IS DISTINCT FROM new.imdb_rating THEN 'imdb_rating' END,
               CASE WHEN old.genre IS DISTINCT FROM new.genre THEN 'genre' END,
               CASE WHEN old.director IS DISTINCT FROM new.director THEN 'director' END,
               CASE WHEN old.actors IS DISTINCT FROM new.actors THEN 'actors' END,
               CASE WHEN old.actors_names IS DISTINCT FROM new.actors_names THEN 'actors_names' END,
               CASE WHEN old.writers IS DISTINCT FROM new.writers THEN 'writers' END,
               CASE WHEN old.writers_names IS DISTINCT FROM new.writers_names
                   THEN 'writers_names' END
           ])) AS differing
    FROM (SELECT * FROM movie_documents WHERE valid) old
    FULL JOIN sync_stream new USING (id)
)
SELECT id, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS fields
FROM compared
WHERE change <> 'changed' OR differing <> []
