-- uses: apply_link_edits
SELECT id, film_id AS film_work_id, target_id AS genre_id
FROM apply_link_edits
WHERE link_table = 'genre_film_work'
