-- uses: due_documents
WITH links AS (
    SELECT film_work_id, person_id, created FROM person_film_work
    WHERE person_id IN (SELECT id FROM person)
    UNION ALL
    SELECT film_work_id, NULL, created FROM genre_film_work WHERE genre_id IN (SELECT id FROM genre)
), ends AS (
    SELECT unnest(['movies', 'person']) AS index_name, unnest([film_work_id, person_id]) AS doc_id,
           created
    FROM links
    WHERE created > TIMESTAMPTZ '2024-06-01 00:00:00+00'
        AND film_work_id IN (SELECT id FROM film_work)
)
SELECT index_name, doc_id, count(*) AS new_links, max(created) AS latest_link
FROM ends ANTI JOIN due_documents USING (index_name, doc_id)
WHERE doc_id IS NOT NULL
GROUP BY index_name, doc_id
