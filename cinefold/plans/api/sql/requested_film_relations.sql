-- uses: film_inline_links, requested_films
SELECT link_table, link_id AS id, film_id, target_id, label, role
FROM film_inline_links
WHERE target_found AND film_id IN (SELECT id FROM requested_films)
