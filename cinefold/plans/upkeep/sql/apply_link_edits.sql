-- uses: all_links
WITH edits AS (
    SELECT *, link_id AS id FROM link_edits
    WHERE link_table IN ('person_film_work', 'genre_film_work')
), last AS (
    SELECT *, min(edited_at) FILTER (op <> 'delete')
        OVER (PARTITION BY link_table, id) AS first_saved
    FROM edits
    QUALIFY row_number()
        OVER (PARTITION BY link_table, id ORDER BY edited_at DESC, edit_id DESC) = 1
), merged AS (
    SELECT * FROM all_links ANTI JOIN last USING (link_table, id)
    UNION ALL
    SELECT e.link_table, e.id, e.film_id, e.target_id,
           CASE WHEN e.link_table = 'person_film_work' THEN coalesce(e.role, 'actor') END,
           CASE WHEN s.id IS NULL THEN e.first_saved ELSE s.created END
    FROM last e
    LEFT JOIN all_links s USING (link_table, id)
    WHERE e.op <> 'delete'
), films AS (
    SELECT f.id AS film_id, greatest(f.modified, max(e.edited_at)) AS film_modified
    FROM main.film_work f
    LEFT JOIN edits e ON e.film_id = f.id
    GROUP BY f.id, f.modified
)
SELECT merged.*, film_modified FROM merged LEFT JOIN films USING (film_id)
