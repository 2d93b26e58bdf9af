-- uses: list_entries
SELECT search_id, date_filter, id, title, type, creation_date, rating
FROM list_entries
WHERE entity = 'film_work' AND date_filter IS NOT NULL
