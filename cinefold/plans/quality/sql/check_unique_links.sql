-- uses: all_links
SELECT link_table, film_id AS film_work_id, target_id, role, count(*) AS copies,
       list(id ORDER BY id) AS link_ids
FROM all_links
GROUP BY link_table, film_id, target_id, role
HAVING copies > 1
