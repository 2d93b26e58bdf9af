-- uses: person_role_films
SELECT p.id, p.full_name, r.role, coalesce(r.film_ids, []) AS film_ids
FROM person p
LEFT JOIN person_role_films r ON r.id = p.id
