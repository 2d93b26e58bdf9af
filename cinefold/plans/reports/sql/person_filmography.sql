-- uses: film_genre_pairs
WITH work AS (
    SELECT c.person_id, f.id AS film_id, f.creation_date, f.rating, list(c.role) AS roles
    FROM person_film_work c
    JOIN film_work f ON f.id = c.film_work_id
    GROUP BY ALL
), main_genres AS (
    SELECT person_id, genre_id
    FROM work JOIN film_genre_pairs USING (film_id)
    GROUP BY person_id, genre_id
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, genre_id) = 1
)
SELECT p.id, p.full_name, count(film_id) AS films,
       count(*) FILTER (list_contains(roles, 'actor')) AS acted,
       count(*) FILTER (list_contains(roles, 'director')) AS directed,
       count(*) FILTER (list_has_any(roles, ['writer', 'scenarist'])) AS wrote,
       min(creation_date) AS first_date, max(creation_date) AS last_date,
       avg(rating) FILTER (rating > 0 AND rating <= 100) AS mean_rating, m.genre_id AS main_genre_id
FROM person p
LEFT JOIN work w ON w.person_id = p.id
LEFT JOIN main_genres m ON m.person_id = p.id
GROUP BY p.id, p.full_name, m.genre_id
