-- uses: all_links, check_foreign_keys
WITH cleaned AS (
    SELECT * REPLACE (CASE WHEN link_table = 'genre_film_work' THEN NULL
                           WHEN coalesce(trim(role, ' '), '') = '' THEN 'actor'
                           WHEN lower(trim(role, ' ')) = 'writer' THEN 'scenarist'
                           ELSE lower(trim(role, ' ')) END AS role)
    FROM all_links
), classified AS (
    SELECT *, first(id) OVER (PARTITION BY link_table, film_id, target_id, role
                              ORDER BY created NULLS LAST, id) AS first_id,
           CASE WHEN (link_table, id) IN (SELECT (link_table, link_id) FROM check_foreign_keys)
               THEN 'orphan'
                WHEN role NOT IN ('actor', 'director', 'scenarist') THEN 'bad_role' END AS fault
    FROM cleaned
)
SELECT link_table, id, role,
       coalesce(fault, CASE WHEN id = first_id THEN 'kept' ELSE 'repeat' END) AS outcome,
       CASE WHEN fault IS NULL THEN first_id END AS kept_id
FROM classified
