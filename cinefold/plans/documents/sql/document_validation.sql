WITH writes AS (
    SELECT DISTINCT write_id, index_name,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT'
               THEN body END END AS doc
    FROM index_writes
), rules(index_name, field, needs) AS (
    VALUES ('movies', 'id', 'uuid'), ('movies', 'title', 'text'), ('movies', 'director', 'text'),
           ('movies', 'description', 'optional text'), ('movies', 'imdb_rating', 'rating'),
           ('movies', 'actors', 'list'), ('movies', 'actors_names', 'list'),
           ('movies', 'writers', 'list'), ('movies', 'writers_names', 'list'),
           ('movies', 'genre', 'list'),
           ('person', 'id', 'uuid'), ('person', 'full_name', 'text'), ('person', 'role', 'text'),
           ('person', 'film_ids', 'list'),
           ('genre', 'id', 'uuid'), ('genre', 'name', 'text')
), fields AS (
    SELECT write_id, field, needs, coalesce(json_type(doc, '$.' || field), 'NULL') AS kind,
           coalesce(json_extract_string(doc, '$.' || field), '') AS text
    FROM writes JOIN rules USING (index_name)
), failures AS (
    SELECT write_id, list(field ORDER BY field) AS fields
    FROM fields
    WHERE NOT CASE needs
        WHEN 'uuid' THEN kind = 'VARCHAR' AND regexp_full_match(
            text, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
        WHEN 'text' THEN kind NOT IN ('NULL', 'ARRAY', 'OBJECT')
        WHEN 'optional text' THEN kind NOT IN ('ARRAY', 'OBJECT')
        WHEN 'list' THEN kind = 'ARRAY'
        ELSE kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            OR (kind = 'VARCHAR' AND regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?'))
    END
    GROUP BY write_id
), classified AS (
    SELECT *, CASE WHEN index_name NOT IN ('movies', 'person', 'genre') THEN ['index']
                   WHEN doc IS NULL THEN ['body']
                   ELSE coalesce(fields, []) END AS errors
    FROM writes LEFT JOIN failures USING (write_id)
)
SELECT write_id, index_name, errors = [] AS valid, errors,
       CASE WHEN errors = [] AND index_name = 'movies'
            THEN try_cast(json_extract_string(doc, '$.imdb_rating') AS DOUBLE) END AS imdb_rating
FROM classified
