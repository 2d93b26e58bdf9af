-- uses: draft_movie_documents
SELECT id, genre FROM draft_movie_documents
