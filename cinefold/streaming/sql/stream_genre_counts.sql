-- uses: apply_film_edits AS film_work, edited_genre_links AS genre_film_work, film_genre_pairs
SELECT g.id AS genre_id, g.name, count(film_id) AS films, count(usable_rating) AS rated,
       avg(usable_rating) AS mean_rating
FROM genre g
LEFT JOIN film_genre_pairs p ON p.genre_id = g.id
GROUP BY g.id, g.name
