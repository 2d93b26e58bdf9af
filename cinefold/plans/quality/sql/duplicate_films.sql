WITH films AS (
    SELECT id, type, year(creation_date)::INTEGER AS year,
           trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' ') AS clean_title,
           (SELECT count(DISTINCT person_id) FROM person_film_work
               WHERE film_work_id = f.id) AS people
    FROM film_work f
)
SELECT id, clean_title, year, count(*) OVER (PARTITION BY clean_title, year, type) AS copies,
       people,
       first(id) OVER (PARTITION BY clean_title, year, type ORDER BY people DESC, id) AS keep_id
FROM films
WHERE clean_title <> '' AND year IS NOT NULL
QUALIFY copies > 1
