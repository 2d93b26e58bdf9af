-- uses: due_documents, incremental_bulk_export, sync_watermarks
SELECT run, name AS index_name, run > 1 AS succeeded,
       (SELECT count(*) FROM due_documents d WHERE d.index_name = name AND run < 3) AS due,
       (SELECT count(*) FROM incremental_bulk_export e
        WHERE e.index_name = name AND (run > 1 OR name = 'movies')) AS stored,
       CASE WHEN run = 1 THEN TIMESTAMPTZ '2024-06-01 00:00:00+00'
            ELSE (SELECT watermark FROM sync_watermarks WHERE source = 'all') END AS watermark
FROM unnest([1, 2, 3]) AS runs(run), unnest(['movies', 'person', 'genre']) AS names(name)
