-- uses: api_movie_records, requested_films
SELECT * FROM api_movie_records SEMI JOIN requested_films USING (id)
