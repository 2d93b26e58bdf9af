SELECT f.id AS film_id, f.title, f.type, f.rating,
       l.id AS genre_link_id, g.id AS genre_id, g.name AS genre_name
FROM film_work f
LEFT JOIN genre_film_work l ON l.film_work_id = f.id
LEFT JOIN genre g ON g.id = l.genre_id
