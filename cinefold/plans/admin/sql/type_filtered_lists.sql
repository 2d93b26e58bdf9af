-- uses: list_entries
SELECT search_id, type_filter, id, title, type, creation_date, rating
FROM list_entries
WHERE entity = 'film_work' AND type_filter IS NOT NULL
