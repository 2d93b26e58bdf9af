-- uses: search_matches
SELECT search_id, id, name
FROM search_matches JOIN genre USING (id)
WHERE entity = 'genre' AND q IS NOT NULL
