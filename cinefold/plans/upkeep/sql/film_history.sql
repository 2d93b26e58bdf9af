WITH states AS (
    SELECT id, NULL::TIMESTAMPTZ AS valid_from,
           struct_pack(title, description, creation_date, rating, type, certificate,
               file_path) AS state
    FROM film_work
    UNION ALL
    SELECT film_id, edited_at, CASE WHEN op <> 'delete'
           THEN struct_pack(title, description, creation_date, rating, type, certificate,
               file_path) END
    FROM film_edits
    QUALIFY row_number() OVER (PARTITION BY film_id, edited_at ORDER BY edit_id DESC) = 1
), different AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM different
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)::INTEGER AS version,
       state.*, valid_from, valid_to
FROM periods
WHERE state IS NOT NULL
