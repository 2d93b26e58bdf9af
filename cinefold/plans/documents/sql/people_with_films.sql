SELECT p.id AS person_id, p.full_name, c.id AS credit_id, c.role, f.id AS film_id, f.title
FROM person p
LEFT JOIN person_film_work c ON c.person_id = p.id
LEFT JOIN film_work f ON f.id = c.film_work_id
