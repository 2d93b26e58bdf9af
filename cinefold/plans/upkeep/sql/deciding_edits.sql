WITH edits AS (
    SELECT 'film_work' AS source, film_id AS id, title AS label, edit_id, edited_at, op
    FROM film_edits
    UNION ALL
    SELECT entity, entity_id, name, edit_id, edited_at, op FROM name_edits
    WHERE entity IN ('person', 'genre')
    UNION ALL
    SELECT link_table, link_id, NULL, edit_id, edited_at, op FROM link_edits
    WHERE link_table IN ('person_film_work', 'genre_film_work')
)
SELECT source, id, label, edit_id, edited_at, op = 'delete' AS deleted
FROM edits
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY edited_at DESC, edit_id DESC) = 1
