-- uses: film_views
SELECT *
FROM film_work
WHERE id IN (SELECT film_id FROM film_views)
  AND regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
