-- uses: draft_movie_documents
SELECT *
FROM draft_movie_documents
JOIN (SELECT film_work_id AS id, max(modified) AS modified,
    count(DISTINCT genre_id) AS changed_genres
      FROM genre_film_work JOIN genre ON genre.id = genre_id
      WHERE modified > TIMESTAMPTZ '2024-06-01 00:00:00+00'
      GROUP BY film_work_id) USING (id)
