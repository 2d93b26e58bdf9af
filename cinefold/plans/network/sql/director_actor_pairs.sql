WITH credits AS (
    SELECT DISTINCT c.person_id, c.role, f.id AS film_id, f.creation_date
    FROM person_film_work c
    JOIN film_work f ON f.id = c.film_work_id
    WHERE c.person_id IN (SELECT id FROM person)
), directed AS (
    SELECT *, count(*) OVER (PARTITION BY person_id) AS total FROM credits WHERE role = 'director'
)
SELECT d.person_id AS director_id, a.person_id AS actor_id, count(*) AS films,
       count(*) / d.total AS share, max(d.creation_date) AS latest_date
FROM directed d
JOIN credits a ON a.film_id = d.film_id AND a.role = 'actor' AND a.person_id <> d.person_id
GROUP BY d.person_id, a.person_id, d.total
HAVING count(*) >= 2
