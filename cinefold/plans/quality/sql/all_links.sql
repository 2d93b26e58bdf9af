SELECT 'person_film_work' AS link_table, id, film_work_id AS film_id, person_id AS target_id, role,
       created
FROM main.person_film_work
UNION ALL
SELECT 'genre_film_work', id, film_work_id, genre_id, NULL, created FROM main.genre_film_work
