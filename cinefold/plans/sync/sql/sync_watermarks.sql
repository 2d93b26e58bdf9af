-- uses: entity_rows
SELECT s.source, count(e.id) AS total,
       count(*) FILTER (e.modified > old) AS changed,
       count(*) FILTER (e.modified = old) AS on_watermark,
       count(e.id) FILTER (e.modified IS NULL) AS unstamped,
       greatest(max(e.modified), old) AS watermark
FROM (SELECT unnest(['film_work', 'person', 'genre', 'all']) AS source,
             TIMESTAMPTZ '2024-06-01 00:00:00+00' AS old) s
LEFT JOIN entity_rows e ON s.source IN (e.source, 'all')
GROUP BY s.source, old
