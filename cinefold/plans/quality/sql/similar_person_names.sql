WITH names AS (
    SELECT trim(regexp_replace(lower(full_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name,
           count(*) AS people
    FROM person
    GROUP BY name
    HAVING length(name) >= 6
), cuts AS (
    SELECT name, people, left(name, place) AS head, substr(name, place + 1 + dropped) AS tail
    FROM names, unnest(generate_series(0, length(name))) AS places(place),
         unnest([0, 1]) AS widths(dropped)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.people AS people_a, b.people AS people_b
FROM cuts a JOIN cuts b USING (head, tail)
WHERE a.name < b.name
