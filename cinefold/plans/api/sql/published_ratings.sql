SELECT id, rating, nullif(rating, 0) AS published FROM film_work
