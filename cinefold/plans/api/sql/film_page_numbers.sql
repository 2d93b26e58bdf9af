SELECT id, row_number() OVER (ORDER BY id) AS position, (position + 49) // 50 AS page
FROM film_work
