SELECT id, modified,
       (SELECT max(p.modified) FROM person_film_work c JOIN person p ON p.id = c.person_id
        WHERE c.film_work_id = f.id) AS person_modified,
       (SELECT max(g.modified) FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
        WHERE l.film_work_id = f.id) AS genre_modified
FROM film_work f
