-- uses: draft_person_documents
SELECT id, role, list_sort(list_distinct([
    CASE WHEN NOT regexp_full_match(
        id, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'id' END,
    CASE WHEN full_name IS NULL THEN 'full_name' END,
    CASE WHEN role IS NULL THEN 'role' END
])) AS errors
FROM draft_person_documents
