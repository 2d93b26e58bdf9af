-- uses: index_upsert, incremental_bulk_export, sync_watermarks
SELECT index_name, doc_id,
       CASE WHEN due.body IS NULL THEN 'kept'
            WHEN stored.write_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome,
       coalesce(due.body, stored.body) AS body,
       (SELECT watermark FROM sync_watermarks WHERE source = 'all') AS watermark
FROM index_upsert stored
FULL JOIN incremental_bulk_export due USING (index_name, doc_id)
