SELECT DISTINCT edit_id, film_id, title, creation_date
FROM film_edits
WHERE op = 'insert' AND creation_date = make_timestamp(epoch_us(edited_at))::DATE
