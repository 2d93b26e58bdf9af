SELECT 'film_work' AS source, 'movies' AS index_name, id, title AS label, modified FROM film_work
UNION ALL SELECT 'person', 'person', id, full_name, modified FROM person
UNION ALL SELECT 'genre', 'genre', id, name, modified FROM genre
