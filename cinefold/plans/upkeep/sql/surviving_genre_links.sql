-- uses: surviving_links
SELECT id, film_id AS film_work_id, target_id AS genre_id, created
FROM surviving_links
WHERE link_table = 'genre_film_work'
