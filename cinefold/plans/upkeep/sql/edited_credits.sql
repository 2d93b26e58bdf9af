-- uses: apply_link_edits
SELECT id, film_id AS film_work_id, target_id AS person_id, role
FROM apply_link_edits
WHERE link_table = 'person_film_work'
