-- uses: entity_rows
SELECT source, id, label, modified
FROM entity_rows
WHERE modified > TIMESTAMPTZ '2024-06-01 00:00:00+00'
