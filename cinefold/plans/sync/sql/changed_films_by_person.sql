-- uses: draft_movie_documents
SELECT *
FROM draft_movie_documents
JOIN (SELECT film_work_id AS id, max(modified) AS modified,
    count(DISTINCT person_id) AS changed_people
      FROM person_film_work JOIN person ON person.id = person_id
      WHERE modified > TIMESTAMPTZ '2024-06-01 00:00:00+00'
      GROUP BY film_work_id) USING (id)
