-- uses: film_genre_pairs, api_movie_records
SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id ORDER BY usable_rating DESC,
           film_id)::INTEGER AS rank,
       g.name AS genre_name, film_id, r.title, r.rating, r.directors
FROM film_genre_pairs
JOIN genre g ON g.id = genre_id
JOIN api_movie_records r ON r.id = film_id
WHERE usable_rating IS NOT NULL
QUALIFY rank <= 50
