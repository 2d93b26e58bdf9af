-- uses: film_people, film_genre_names
SELECT id, people, genre
FROM film_people JOIN film_genre_names USING (id)
WHERE len(people) = 0 OR len(genre) = 0
