WITH stored AS (
    SELECT 'genre' AS entity, id, name, description, created, modified FROM main.genre
    UNION ALL SELECT 'person', id, full_name, NULL, created, modified FROM main.person
), last AS (
    SELECT *, entity_id AS id,
           min(edited_at) FILTER (op <> 'delete')
               OVER (PARTITION BY entity, entity_id) AS first_saved
    FROM name_edits
    WHERE entity IN ('person', 'genre')
    QUALIFY row_number()
        OVER (PARTITION BY entity, entity_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * FROM stored ANTI JOIN last USING (entity, id)
UNION ALL
SELECT e.entity, e.id, e.name, CASE WHEN e.entity = 'genre' THEN e.description END,
       CASE WHEN s.id IS NULL THEN e.first_saved ELSE s.created END, e.edited_at
FROM last e
LEFT JOIN stored s USING (entity, id)
WHERE e.op <> 'delete'
