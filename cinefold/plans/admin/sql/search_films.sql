-- uses: search_matches
SELECT search_id, id, title
FROM search_matches JOIN film_work USING (id)
WHERE entity = 'film_work' AND q IS NOT NULL
