WITH reasons AS (
    SELECT id, 'film' AS reason, modified FROM film_work
    UNION ALL
    SELECT film_work_id, 'person', modified
    FROM person_film_work JOIN person ON person.id = person_id
    UNION ALL
    SELECT film_work_id, 'genre', modified FROM genre_film_work JOIN genre ON genre.id = genre_id
)
SELECT id, bool_or(reason = 'film') AS by_film, bool_or(reason = 'person') AS by_person,
       bool_or(reason = 'genre') AS by_genre, max(modified) AS modified
FROM reasons
WHERE modified > TIMESTAMPTZ '2024-06-01 00:00:00+00' AND id IN (SELECT id FROM film_work)
GROUP BY id
