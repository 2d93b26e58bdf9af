SELECT c.person_id AS id, c.role, list_sort(list_distinct(list(f.id))) AS film_ids
FROM person_film_work c
LEFT JOIN film_work f ON f.id = c.film_work_id
GROUP BY c.person_id, c.role
