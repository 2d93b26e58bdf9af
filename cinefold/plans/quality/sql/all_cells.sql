WITH texts AS (
    SELECT 'film_work' AS source, id, to_json(t) AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM film_work) t
    UNION ALL SELECT 'person', id, to_json(t) FROM person t
    UNION ALL SELECT 'genre', id, to_json(t) FROM genre t
    UNION ALL SELECT 'person_film_work', id, to_json(t) FROM person_film_work t
    UNION ALL SELECT 'genre_film_work', id, to_json(t) FROM genre_film_work t
)
SELECT source, id, field, cells ->> field AS value
FROM texts, unnest(json_keys(cells)) AS fields(field)
