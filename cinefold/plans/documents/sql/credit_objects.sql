SELECT c.id AS credit_id, c.film_work_id AS film_id,
       {'id': p.id, 'name': p.full_name, 'role': c.role} AS entry, to_json(entry)::VARCHAR AS json
FROM person_film_work c
JOIN person p ON p.id = c.person_id
