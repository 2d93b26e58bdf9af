-- uses: all_links
WITH targets AS (
    SELECT 'person_film_work' AS link_table, id AS target_id, full_name AS label FROM person
    UNION ALL SELECT 'genre_film_work', id, name FROM genre
)
SELECT l.link_table, l.id AS link_id, l.film_id,
       row_number() OVER (PARTITION BY l.link_table, l.film_id ORDER BY l.id)::INTEGER AS position,
       l.target_id, t.target_id IS NOT NULL AS target_found, t.label, l.role
FROM all_links l
LEFT JOIN targets t USING (link_table, target_id)
WHERE l.film_id IN (SELECT id FROM film_work)
