-- uses: film_views
WITH counted AS (
    SELECT to_timestamp((epoch_us(requested_at) // 3600000000 - back) * 3600) AS window_start,
           film_id, count(*) AS views
    FROM film_views, range(6) AS hours(back)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY views DESC, film_id)::INTEGER AS rank,
       film_id, title, views
FROM counted JOIN film_work ON id = film_id
QUALIFY rank <= 10
