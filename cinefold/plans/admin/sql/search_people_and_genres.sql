-- uses: search_people, search_genres
SELECT search_id, 'person' AS entity, id, name FROM search_people
UNION ALL SELECT search_id, 'genre', id, name FROM search_genres
