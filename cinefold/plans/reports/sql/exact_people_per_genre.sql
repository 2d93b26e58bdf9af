-- uses: memberships, film_genre_pairs
SELECT genre_id, period, count(DISTINCT person_id) AS people
FROM memberships JOIN film_genre_pairs USING (film_id) JOIN film_work ON id = film_id,
     unnest(['all', coalesce((year(creation_date) // 10 * 10)::VARCHAR, 'unknown')]) AS p(period)
GROUP BY genre_id, period
