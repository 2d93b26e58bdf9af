-- uses: film_genre_pairs
SELECT genre_id, list(usable_rating ORDER BY usable_rating) AS ratings
FROM film_genre_pairs
WHERE usable_rating IS NOT NULL
GROUP BY genre_id
