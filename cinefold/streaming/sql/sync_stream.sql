-- uses: apply_film_edits AS film_work, edited_people AS person, edited_genres AS genre
-- uses: edited_credits AS person_film_work, edited_genre_links AS genre_film_work, movie_documents
SELECT * EXCLUDE (valid) FROM movie_documents WHERE valid
