-- uses: film_page_numbers
WITH pages AS (
    SELECT count, total_pages, unnest(generate_series(1, total_pages)) AS page
    FROM (SELECT count(*) AS count, greatest(1, (count(*) + 49) // 50) AS total_pages
        FROM film_work)
)
SELECT page, count, total_pages, nullif(page - 1, 0) AS prev, nullif(page, total_pages) + 1 AS next,
       count(id)::INTEGER AS films, min(id) AS first_id, max(id) AS last_id
FROM pages LEFT JOIN film_page_numbers USING (page)
GROUP BY page, count, total_pages
