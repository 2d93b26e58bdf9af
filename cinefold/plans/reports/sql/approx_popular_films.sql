-- uses: film_views
SELECT film_id, title, count(*) AS views, (SELECT count(*) FROM film_views) AS total_views
FROM film_views JOIN film_work ON id = film_id
GROUP BY film_id, title
HAVING views * 1000 >= total_views
