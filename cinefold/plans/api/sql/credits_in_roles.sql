SELECT c.id AS credit_id, c.film_work_id AS film_id, c.person_id, c.role, p.full_name
FROM person_film_work c
JOIN person p ON p.id = c.person_id
WHERE c.role IN ('actor', 'director', 'scenarist')
