-- uses: api_movie_records
SELECT id, list_sort(list_distinct([
    CASE WHEN NOT regexp_full_match(
        id, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'id' END,
    CASE WHEN title IS NULL THEN 'title' END,
    CASE WHEN type IS NULL THEN 'type' END,
    CASE WHEN rating IS NULL THEN 'rating' END,
    CASE WHEN list_count(genres) < len(genres) THEN 'genres' END,
    CASE WHEN list_count(actors) < len(actors) THEN 'actors' END,
    CASE WHEN list_count(directors) < len(directors) THEN 'directors' END,
    CASE WHEN list_count(writers) < len(writers) THEN 'writers' END
])) AS errors
FROM api_movie_records
WHERE errors <> []
