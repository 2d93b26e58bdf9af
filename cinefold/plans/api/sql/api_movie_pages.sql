-- uses: page_envelopes, film_page_numbers, api_movie_records
SELECT page, count, total_pages, prev, next,
       coalesce((SELECT list(r ORDER BY r.id) FROM api_movie_records r
                 JOIN film_page_numbers n ON n.id = r.id WHERE n.page = e.page), []) AS results
FROM page_envelopes e
