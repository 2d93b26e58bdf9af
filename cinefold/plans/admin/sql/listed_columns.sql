SELECT 'film_work' AS entity, id, title, type, creation_date, rating FROM film_work
UNION ALL BY NAME SELECT 'person' AS entity, id, full_name AS name FROM person
UNION ALL BY NAME SELECT 'genre' AS entity, id, name FROM genre
