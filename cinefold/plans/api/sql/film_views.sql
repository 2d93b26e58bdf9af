SELECT DISTINCT r.request_id, r.client_id, r.requested_at, f.id AS film_id
FROM api_requests r
JOIN film_work f ON r.url_path = '/api/v1/movies/' || f.id || '/'
WHERE r.http_method = 'GET'
