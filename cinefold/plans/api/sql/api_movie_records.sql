WITH names AS (
    SELECT c.film_work_id AS film_id, c.role,
           list(p.full_name ORDER BY p.full_name NULLS LAST) AS names
    FROM person_film_work c
    JOIN person p ON p.id = c.person_id
    GROUP BY c.film_work_id, c.role
)
SELECT id, title, description, creation_date, nullif(rating, 0) AS rating, type,
       coalesce((SELECT list(g.name ORDER BY g.name NULLS LAST)
                 FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
                 WHERE l.film_work_id = f.id), []) AS genres,
       coalesce(a.names, []) AS actors,
       coalesce(d.names, []) AS directors,
       coalesce(w.names, []) AS writers
FROM film_work f
LEFT JOIN names a ON a.film_id = f.id AND a.role = 'actor'
LEFT JOIN names d ON d.film_id = f.id AND d.role = 'director'
LEFT JOIN names w ON w.film_id = f.id AND w.role = 'scenarist'
