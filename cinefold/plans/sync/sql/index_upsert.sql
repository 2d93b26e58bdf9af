SELECT index_name, doc_id, body, write_id, sent_at,
       count(*) OVER (PARTITION BY index_name, doc_id) AS writes
FROM (SELECT DISTINCT * FROM index_writes)
QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY sent_at DESC, write_id DESC) = 1
