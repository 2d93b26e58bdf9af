-- uses: list_pages
SELECT search_id, position, total, id, title, type, creation_date, rating
FROM list_pages
WHERE entity = 'film_work'
