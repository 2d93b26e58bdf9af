SELECT DISTINCT f.id AS film_id, g.id AS genre_id,
       CASE WHEN f.rating > 0 AND f.rating <= 100 THEN f.rating END AS usable_rating
FROM genre_film_work l
JOIN film_work f ON f.id = l.film_work_id
JOIN genre g ON g.id = l.genre_id
