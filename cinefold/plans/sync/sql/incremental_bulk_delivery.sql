-- uses: incremental_bulk_export
SELECT index_name, doc_id,
       CASE WHEN strlen(body) > 16384 THEN 'rejected' ELSE 'indexed' END AS status,
       1 AS attempts, strlen(body) AS body_bytes
FROM incremental_bulk_export
