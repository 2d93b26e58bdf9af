-- uses: api_movie_pages
SELECT * FROM api_movie_pages WHERE page = 1
