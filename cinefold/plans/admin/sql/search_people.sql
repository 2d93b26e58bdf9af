-- uses: search_matches
SELECT search_id, id, full_name AS name
FROM search_matches JOIN person USING (id)
WHERE entity = 'person' AND q IS NOT NULL
