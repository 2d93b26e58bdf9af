SELECT 'film_edits' AS source, edit_id, op, editor_id, edited_at, committed_at FROM film_edits
UNION SELECT 'name_edits', edit_id, op, editor_id, edited_at, committed_at FROM name_edits
UNION SELECT 'link_edits', edit_id, op, editor_id, edited_at, committed_at FROM link_edits
