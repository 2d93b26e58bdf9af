-- uses: api_list_requests, api_detail_requests
WITH answered AS (
    SELECT DISTINCT request_id, client_id, date_trunc('hour', requested_at) AS hour,
           date_trunc('minute', requested_at) AS minute, coalesce(l.status, d.status) AS status,
           CASE WHEN l.status > 0 THEN 'list' WHEN d.status > 0 THEN 'detail' ELSE 'other' END
               AS endpoint
    FROM api_requests
    LEFT JOIN api_list_requests l USING (request_id)
    LEFT JOIN api_detail_requests d USING (request_id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint, status, minute) AS in_minute,
           count(client_id) OVER (PARTITION BY hour, endpoint, status, client_id) AS by_client
    FROM answered
)
SELECT hour, endpoint, status, count(*) AS requests, count(*) - count(client_id) AS anonymous,
       count(DISTINCT client_id) AS clients, max(in_minute) AS peak_minute_requests,
       first(client_id ORDER BY by_client DESC, client_id) AS top_client_id,
       max(by_client) AS top_client_requests
FROM counted
GROUP BY hour, endpoint, status
