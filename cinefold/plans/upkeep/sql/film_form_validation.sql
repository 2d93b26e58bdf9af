WITH forms AS (SELECT DISTINCT * FROM film_forms),
genres AS (SELECT form_id, unnest(genre_ids) AS id FROM forms),
credits AS (SELECT form_id, unnest(credits) AS credit FROM forms),
errors AS (
    SELECT form_id, 'creation_date' AS code FROM forms
    WHERE NOT coalesce(regexp_full_match(trim(creation_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_cast(creation_date AS DATE) >= DATE '0001-01-01', false)
    UNION SELECT form_id, 'rating' FROM forms
    WHERE trim(rating, ' ') <> ''
      AND NOT coalesce(regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                       AND try_cast(rating AS DECIMAL(38, 30)) BETWEEN 0 AND 100, false)
    UNION SELECT form_id, 'type' FROM forms WHERE trim(type, ' ') NOT IN ('', 'movie', 'tv_show')
    UNION SELECT form_id, 'certificate' FROM forms WHERE length(trim(certificate, ' ')) > 512
    UNION SELECT form_id, 'genre' FROM genres ANTI JOIN genre USING (id)
    UNION SELECT form_id, 'person' FROM credits ANTI JOIN person ON person.id = credit.person_id
    UNION SELECT form_id, 'role' FROM credits
    WHERE trim(credit.role, ' ') NOT IN ('', 'actor', 'director', 'scenarist')
)
SELECT form_id, count(code) = 0 AS accepted, list_sort(list_distinct(list(code))) AS errors
FROM forms LEFT JOIN errors USING (form_id)
GROUP BY form_id
