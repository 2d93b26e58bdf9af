-- uses: film_views
WITH steps AS (
    SELECT client_id, lag(film_id) OVER visit AS film_id, film_views.film_id AS next_film_id,
           requested_at - lag(requested_at) OVER visit AS pause
    FROM film_views
    WHERE client_id IS NOT NULL
    WINDOW visit AS (PARTITION BY client_id ORDER BY requested_at, request_id)
), counted AS (
    SELECT film_id, next_film_id, count(DISTINCT client_id) AS clients, count(*) AS steps
    FROM steps
    WHERE film_id <> next_film_id AND pause <= INTERVAL 30 MINUTE
    GROUP BY film_id, next_film_id
)
SELECT film_id,
       row_number() OVER (PARTITION BY film_id ORDER BY clients DESC, steps DESC,
           next_film_id)::INTEGER AS rank,
       next_film_id, clients, steps
FROM counted
QUALIFY rank <= 5
