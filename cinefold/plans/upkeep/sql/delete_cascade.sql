-- uses: deciding_edits, entity_rows, all_links
WITH gone AS (
    SELECT source, id FROM deciding_edits SEMI JOIN entity_rows USING (source, id) WHERE deleted
)
SELECT source, id, 'direct' AS cause FROM gone
UNION ALL
SELECT l.link_table, l.id,
       CASE WHEN t.id IS NULL THEN 'film' WHEN f.id IS NULL THEN 'target' ELSE 'both' END
FROM all_links l
LEFT JOIN gone f ON f.source = 'film_work' AND f.id = l.film_id
LEFT JOIN gone t ON t.source || '_film_work' = l.link_table AND t.id = l.target_id
WHERE f.id IS NOT NULL OR t.id IS NOT NULL
