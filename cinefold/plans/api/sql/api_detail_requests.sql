-- uses: api_movie_records
WITH asked AS (
    SELECT DISTINCT request_id, http_method, split_part(url_path, '/', 5) AS key,
           regexp_full_match(key,
               '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') AS well_formed
    FROM api_requests
    WHERE regexp_full_match(url_path, '/api/v1/movies/[^/]+/')
)
SELECT request_id,
       CASE WHEN NOT well_formed THEN 404 WHEN http_method <> 'GET' THEN 405
            WHEN r.id IS NULL THEN 404 ELSE 200 END AS status,
       r.*
FROM asked
LEFT JOIN api_movie_records r ON r.id = CASE WHEN well_formed AND http_method = 'GET' THEN key END
