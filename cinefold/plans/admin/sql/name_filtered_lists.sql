-- uses: list_entries
SELECT search_id, name_filter, id, name
FROM list_entries
WHERE entity <> 'film_work' AND name_filter IS NOT NULL
