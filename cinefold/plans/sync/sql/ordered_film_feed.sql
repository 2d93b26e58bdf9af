SELECT id, title, modified FROM film_work ORDER BY modified NULLS LAST, id
