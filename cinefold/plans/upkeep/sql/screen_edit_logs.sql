WITH states AS (
    SELECT 'film_work' AS entity, film_id AS id, edited_at, edit_id, op FROM film_edits
    UNION ALL SELECT entity, entity_id, edited_at, edit_id, op FROM name_edits
    UNION ALL SELECT 'film_work', id, '-infinity'::TIMESTAMPTZ, 0, 'insert' FROM film_work
    UNION ALL SELECT 'person', id, '-infinity'::TIMESTAMPTZ, 0, 'insert' FROM person
    UNION ALL SELECT 'genre', id, '-infinity'::TIMESTAMPTZ, 0, 'insert' FROM genre
), judged AS (
    SELECT 'film_edits' AS source, edit_id, op, true AS known, [
        if(length(certificate) <= 512, NULL, 'certificate'),
        if(creation_date IS NULL, 'creation_date', NULL),
        if(description IS NULL, 'description', NULL),
        if(rating BETWEEN 0 AND 100, NULL, 'rating'),
        if(title IS NULL, 'title', NULL),
        if(type IN ('movie', 'tv_show'), NULL, 'type')] AS failing
    FROM film_edits
    UNION
    SELECT 'name_edits', edit_id, op, entity IN ('person', 'genre'), [
        if(entity = 'genre' AND description IS NULL, 'description', NULL),
        if(name IS NULL OR entity = 'genre' AND length(name) NOT BETWEEN 1 AND 255, 'name', NULL)]
    FROM name_edits
    UNION
    SELECT 'link_edits', edit_id, op, link_table IN ('person_film_work', 'genre_film_work'), [
        if((SELECT arg_max(s.op, (s.edited_at, s.edit_id)) FROM states s
            WHERE s.entity = 'film_work' AND s.id = l.film_id AND s.edited_at <= l.edited_at
           ) <> 'delete', NULL, 'film_id'),
        if(link_table = 'person_film_work' AND role NOT IN ('actor', 'director', 'scenarist'),
           'role', NULL),
        if((SELECT arg_max(s.op, (s.edited_at, s.edit_id)) FROM states s
            WHERE s.entity || '_film_work' = l.link_table AND s.id = l.target_id
              AND s.edited_at <= l.edited_at
           ) <> 'delete', NULL, 'target_id')]
    FROM link_edits l
), named AS (
    SELECT source, edit_id,
           CASE WHEN NOT known THEN ['table'] WHEN op = 'delete' THEN []
                ELSE [name FOR name IN failing IF name IS NOT NULL] END AS errors
    FROM judged
)
SELECT source, edit_id, len(errors) = 0 AS accepted, errors FROM named
