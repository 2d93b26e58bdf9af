-- uses: surviving_links
SELECT id, film_id AS film_work_id, target_id AS person_id, role, created
FROM surviving_links
WHERE link_table = 'person_film_work'
