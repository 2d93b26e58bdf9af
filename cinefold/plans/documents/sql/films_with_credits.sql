SELECT f.id AS film_id, f.title, f.type, f.rating,
       c.id AS credit_id, c.role, p.id AS person_id, p.full_name
FROM film_work f
LEFT JOIN person_film_work c ON c.film_work_id = f.id
LEFT JOIN person p ON p.id = c.person_id
