WITH cast_list AS (
    SELECT DISTINCT c.film_work_id AS film_id, c.role, p.id, p.full_name AS name
    FROM person_film_work c
    JOIN person p ON p.id = c.person_id
), by_role AS (
    SELECT film_id, role,
           list({'id': id, 'name': name} ORDER BY id) AS people,
           list(name ORDER BY id) AS names
    FROM cast_list
    GROUP BY film_id, role
)
SELECT f.id, f.title, f.description, f.rating AS imdb_rating,
       coalesce((SELECT list(DISTINCT g.name ORDER BY g.name)
                 FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
                 WHERE l.film_work_id = f.id AND g.name IS NOT NULL), []) AS genre,
       CASE WHEN d.film_id IS NULL THEN '' ELSE d.names[-1] END AS director,
       coalesce(a.people, []) AS actors, coalesce(a.names, []) AS actors_names,
       coalesce(w.people, []) AS writers, coalesce(w.names, []) AS writers_names
FROM film_work f
LEFT JOIN by_role a ON a.film_id = f.id AND a.role = 'actor'
LEFT JOIN by_role w ON w.film_id = f.id AND w.role = 'writer'
LEFT JOIN by_role d ON d.film_id = f.id AND d.role = 'director'
