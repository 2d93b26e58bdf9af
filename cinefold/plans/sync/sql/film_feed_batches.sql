WITH feeds AS (
    SELECT 'full' AS feed, id, modified FROM film_work
    UNION ALL
    SELECT 'incremental', id, modified FROM film_work
    WHERE modified > TIMESTAMPTZ '2024-06-01 00:00:00+00'
)
SELECT *, row_number() OVER (PARTITION BY feed ORDER BY modified NULLS LAST, id) AS position,
       (position + 199) // 200 AS batch
FROM feeds
