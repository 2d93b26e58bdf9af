-- uses: draft_movie_documents
SELECT id, director FROM draft_movie_documents
