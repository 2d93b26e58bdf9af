-- uses: api_movie_records
SELECT id, genres, actors, directors, writers FROM api_movie_records
