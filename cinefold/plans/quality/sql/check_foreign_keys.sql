-- uses: all_links
SELECT link_table, id AS link_id, 'film_work_id' AS field, film_id AS missing_id
FROM all_links WHERE film_id NOT IN (SELECT id FROM film_work)
UNION ALL
SELECT 'person_film_work', id, 'person_id', person_id
FROM person_film_work WHERE person_id NOT IN (SELECT id FROM person)
UNION ALL
SELECT 'genre_film_work', id, 'genre_id', genre_id
FROM genre_film_work WHERE genre_id NOT IN (SELECT id FROM genre)
