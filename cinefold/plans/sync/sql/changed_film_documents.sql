-- uses: draft_movie_documents
SELECT d.*, f.modified
FROM draft_movie_documents d JOIN film_work f USING (id)
WHERE f.modified > TIMESTAMPTZ '2024-06-01 00:00:00+00'
