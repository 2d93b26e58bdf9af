SELECT e.edit_id, e.film_id, count(DISTINCT r.request_id) AS reads,
       count(DISTINCT r.request_id) FILTER (r.requested_at < e.committed_at) AS stale_reads
FROM film_edits e
LEFT JOIN (SELECT * FROM api_requests WHERE http_method = 'GET') r
       ON r.url_path = '/api/v1/movies/' || e.film_id || '/'
      AND r.requested_at >= e.edited_at AND r.requested_at < e.edited_at + INTERVAL 10 MINUTE
GROUP BY e.edit_id, e.film_id
