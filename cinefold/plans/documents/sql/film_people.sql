-- uses: credit_objects
WITH entries AS (SELECT DISTINCT film_id, entry FROM credit_objects)
SELECT id, coalesce((SELECT list(entry ORDER BY entry.id, entry.role NULLS FIRST)
                     FROM entries WHERE film_id = f.id), []) AS people
FROM film_work f
