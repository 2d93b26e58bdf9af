-- uses: api_movie_records
SELECT id, to_json(r)::VARCHAR AS body
FROM (SELECT * REPLACE (CASE WHEN isfinite(rating) THEN rating END AS rating)
    FROM api_movie_records) r
