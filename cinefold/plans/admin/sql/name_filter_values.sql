-- uses: listed_columns
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY name NULLS LAST) AS position,
       name, count(*) AS entries
FROM listed_columns
WHERE entity <> 'film_work'
GROUP BY entity, name
