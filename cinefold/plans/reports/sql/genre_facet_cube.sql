-- uses: film_genre_pairs
WITH facets AS (
    SELECT DISTINCT grouped_by, f.id,
           CASE WHEN rating > 0 AND rating <= 100 THEN rating END AS rating,
           CASE WHEN grouped_by LIKE '%genre%' THEN genre_id END AS genre_id,
           CASE WHEN grouped_by LIKE '%type%' THEN type END AS type,
           CASE WHEN grouped_by LIKE '%decade%'
               THEN year(creation_date) // 10 * 10 END::INTEGER AS decade
    FROM film_work f
    LEFT JOIN film_genre_pairs ON film_id = f.id,
         unnest(['', 'genre', 'type', 'decade', 'genre,type', 'genre,decade', 'type,decade',
                 'genre,type,decade']) AS subsets(grouped_by)
)
SELECT grouped_by, genre_id, type, decade, count(*) AS films, count(rating) AS rated,
       avg(rating) AS mean_rating
FROM facets
GROUP BY grouped_by, genre_id, type, decade
