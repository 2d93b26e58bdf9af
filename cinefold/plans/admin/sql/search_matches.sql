WITH searchable AS (
    SELECT 'film_work' AS entity, id, [title, description, id] AS fields FROM film_work
    UNION ALL SELECT 'person', id, [full_name, id] FROM person
    UNION ALL SELECT 'genre', id, [description, id] FROM genre
), terms AS (
    SELECT search_id, unnest(
        regexp_extract_all(q, '(?s)"(.*?)"(?:\s|$)|''(.*?)''(?:\s|$)|(\S+)', part)
    ) AS term
    FROM admin_searches, unnest([1, 2, 3]) AS parts(part)
)
SELECT s.*, r.id
FROM admin_searches s
JOIN searchable r USING (entity)
WHERE NOT EXISTS (
    SELECT 1 FROM terms t
    WHERE t.search_id = s.search_id AND t.term <> ''
      AND NOT list_contains([contains(upper(field), upper(t.term)) FOR field IN r.fields], true)
)
