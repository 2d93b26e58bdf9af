SELECT DISTINCT person_id, film_work_id AS film_id
FROM person_film_work
WHERE person_id IN (SELECT id FROM person) AND film_work_id IN (SELECT id FROM film_work)
