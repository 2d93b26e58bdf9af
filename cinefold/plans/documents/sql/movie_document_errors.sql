-- uses: draft_movie_documents
SELECT id, list_sort(list_distinct([
    CASE WHEN NOT regexp_full_match(
        id, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'id' END,
    CASE WHEN title IS NULL THEN 'title' END,
    CASE WHEN director IS NULL THEN 'director' END
])) AS errors
FROM draft_movie_documents
