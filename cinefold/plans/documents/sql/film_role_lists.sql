-- uses: draft_movie_documents
SELECT id, actors, writers FROM draft_movie_documents
