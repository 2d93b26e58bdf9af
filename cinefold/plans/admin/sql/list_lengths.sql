-- uses: list_entries
SELECT search_id, entity,
       (SELECT count(*) FROM list_entries e WHERE e.search_id = s.search_id) AS total
FROM admin_searches s
