-- uses: bulk_export, index_upsert
SELECT * FROM bulk_export ANTI JOIN index_upsert USING (index_name, doc_id, body)
UNION ALL
SELECT index_name, doc_id, '{"delete":{"_index":"' || index_name || '","_id":"' || doc_id || '"}}',
       NULL
FROM index_upsert ANTI JOIN bulk_export USING (index_name, doc_id)
WHERE index_name IN ('movies', 'person', 'genre')
