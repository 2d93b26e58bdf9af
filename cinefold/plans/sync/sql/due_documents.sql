-- uses: change_feed_union, changed_rows
SELECT 'movies' AS index_name, id AS doc_id FROM change_feed_union
UNION ALL
SELECT source, id FROM changed_rows WHERE source <> 'film_work'
