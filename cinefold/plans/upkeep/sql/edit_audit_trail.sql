WITH edits AS (
    SELECT DISTINCT 'film_work' AS source, film_id AS id, * EXCLUDE (film_id) FROM film_edits
    UNION ALL BY NAME
    SELECT DISTINCT entity AS source, entity_id AS id, edit_id, op, editor_id, edited_at,
           if(entity = 'person', name, NULL) AS full_name, if(entity = 'genre', name, NULL) AS name,
           if(entity = 'genre', description, NULL) AS description
    FROM name_edits WHERE entity IN ('person', 'genre')
    UNION ALL BY NAME
    SELECT DISTINCT link_table AS source, link_id AS id, edit_id, op, editor_id, edited_at,
           film_id AS film_work_id, target_id AS person_id, coalesce(role, 'actor') AS role
    FROM link_edits WHERE link_table = 'person_film_work'
    UNION ALL BY NAME
    SELECT DISTINCT link_table AS source, link_id AS id, edit_id, op, editor_id, edited_at,
           film_id AS film_work_id, target_id AS genre_id
    FROM link_edits WHERE link_table = 'genre_film_work'
    UNION ALL BY NAME SELECT 'film_work' AS source, * FROM film_work
    UNION ALL BY NAME SELECT 'person' AS source, * FROM person
    UNION ALL BY NAME SELECT 'genre' AS source, * FROM genre
    UNION ALL BY NAME SELECT 'person_film_work' AS source, * FROM person_film_work
    UNION ALL BY NAME SELECT 'genre_film_work' AS source, * FROM genre_film_work
), states AS (
    SELECT *, if(op = 'delete', NULL, map_entries(MAP {
               'certificate': certificate, 'creation_date': creation_date::VARCHAR,
               'description': description, 'file_path': file_path, 'film_work_id': film_work_id,
               'full_name': full_name, 'genre_id': genre_id, 'name': name, 'person_id': person_id,
               'rating': if(rating = 0, 0, rating)::VARCHAR, 'role': role, 'title': title,
               'type': type})) AS now,
           lag(now) OVER (PARTITION BY source, id ORDER BY edited_at NULLS FIRST, edit_id) AS was
    FROM edits
)
SELECT source, edit_id, id, editor_id, edited_at,
       CASE WHEN was IS NOT DISTINCT FROM now THEN 'none' WHEN was IS NULL THEN 'added'
            WHEN now IS NULL THEN 'deleted' ELSE 'changed' END AS effect,
       if(effect = 'changed',
          [now[i].key FOR i IN range(1, 14) IF now[i].value IS DISTINCT FROM was[i].value],
          []) AS fields
FROM states
WHERE edit_id IS NOT NULL
