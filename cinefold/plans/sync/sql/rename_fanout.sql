WITH edited AS (
    SELECT entity, entity_id, count(DISTINCT edit_id) AS edits
    FROM name_edits
    WHERE entity IN ('person', 'genre')
    GROUP BY entity, entity_id
), links AS (
    SELECT 'person' AS entity, person_id AS entity_id, film_work_id FROM person_film_work
    UNION SELECT 'genre', genre_id, film_work_id FROM genre_film_work
), causes AS (
    SELECT *, count(*) OVER (PARTITION BY film_work_id) AS causes
    FROM links SEMI JOIN edited USING (entity, entity_id)
    WHERE film_work_id IN (SELECT id FROM film_work)
)
SELECT entity, entity_id, edits, count(film_work_id) AS films,
       count(*) FILTER (causes = 1) AS only_cause
FROM edited LEFT JOIN causes USING (entity, entity_id)
GROUP BY entity, entity_id, edits
