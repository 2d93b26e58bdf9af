WITH last AS (
    SELECT *, min(edited_at) FILTER (op <> 'delete') OVER (PARTITION BY film_id) AS first_saved
    FROM film_edits
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * FROM main.film_work WHERE id NOT IN (SELECT film_id FROM last)
UNION ALL
SELECT e.film_id, e.title, e.description, e.creation_date, e.rating, e.type, e.certificate,
       e.file_path,
       CASE WHEN f.id IS NULL THEN e.first_saved ELSE f.created END, e.edited_at
FROM last e
LEFT JOIN main.film_work f ON f.id = e.film_id
WHERE e.op <> 'delete'
