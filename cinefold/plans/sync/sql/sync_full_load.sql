-- uses: entity_rows, bulk_export
SELECT e.index_name, e.id AS doc_id,
       CASE WHEN b.body IS NULL THEN 'rejected' ELSE 'indexed' END AS status,
       b.body, max(e.modified) OVER () AS watermark
FROM entity_rows e
LEFT JOIN bulk_export b ON b.index_name = e.index_name AND b.doc_id = e.id
