-- uses: bulk_export
SELECT index_name, doc_id,
       CASE WHEN strlen(body) > 16384 THEN 'rejected' ELSE 'indexed' END AS status,
       CASE WHEN index_name = 'genre' THEN 2 ELSE 1 END AS attempts,
       strlen(body) AS body_bytes
FROM bulk_export
