-- uses: entity_rows, all_links
WITH keys AS (
    SELECT source, 'id' AS fields, [id] AS key FROM entity_rows
    UNION ALL SELECT link_table, 'id', [id] FROM all_links
    UNION ALL
    SELECT 'person_film_work', 'film_work_id,person_id,role', [film_work_id, person_id, role]
    FROM person_film_work
    UNION ALL
    SELECT 'genre_film_work', 'film_work_id,genre_id', [film_work_id, genre_id]
    FROM genre_film_work
)
SELECT source, fields, key, count(*) AS copies FROM keys GROUP BY ALL HAVING copies > 1
