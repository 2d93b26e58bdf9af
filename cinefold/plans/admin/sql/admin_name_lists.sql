-- uses: list_pages
SELECT search_id, position, total, entity, id, name FROM list_pages WHERE entity <> 'film_work'
