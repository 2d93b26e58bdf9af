-- uses: draft_movie_documents
SELECT id, actors_names, writers_names FROM draft_movie_documents
