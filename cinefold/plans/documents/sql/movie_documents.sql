-- uses: draft_movie_documents
SELECT *, title IS NOT NULL AND director IS NOT NULL AS valid
FROM draft_movie_documents
