-- uses: page_envelopes
WITH asked AS (
    SELECT DISTINCT request_id, http_method,
           CASE WHEN coalesce(page, '') = '' THEN 1
                WHEN page = 'last' THEN (SELECT max(total_pages) FROM page_envelopes)
                WHEN regexp_full_match(page, ' *[+-]?[0-9]+ *') THEN try_cast(page AS BIGINT)
           END AS number
    FROM api_requests
    WHERE url_path = '/api/v1/movies/'
)
SELECT request_id,
       CASE WHEN http_method <> 'GET' THEN 405 WHEN page IS NULL THEN 404 ELSE 200 END AS status,
       page AS page_number, e.* EXCLUDE (page)
FROM asked
LEFT JOIN page_envelopes e ON e.page = asked.number AND http_method = 'GET'
